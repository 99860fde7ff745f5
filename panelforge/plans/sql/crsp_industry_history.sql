-- SIC (0 = unknown) and NAICS spells from the name history.
SELECT DISTINCT permno, namedt, nameendt,
       CASE WHEN siccd = 0 THEN NULL ELSE siccd END AS sic,
       TRY_CAST(naics AS INTEGER) AS naics
FROM crsp_names
