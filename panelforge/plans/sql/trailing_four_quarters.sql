-- Trailing four-quarter sums of quarterly flows.
WITH q0 AS (SELECT DISTINCT * FROM comp_quarterly WHERE indfmt = 'INDL' AND consol = 'C'),
qs AS (SELECT * FROM q0 QUALIFY row_number() OVER (PARTITION BY gvkey, datadate ORDER BY datafmt, popsrc) = 1)
SELECT gvkey, datadate,
       CASE WHEN count(*) OVER w = 4 AND sum(fqtr) OVER w = 10 AND count(saleq) OVER w = 4 THEN sum(saleq) OVER w ELSE CASE WHEN fqtr = 4 THEN saley END END AS sale_ttm,
       CASE WHEN count(*) OVER w = 4 AND sum(fqtr) OVER w = 10 AND count(niq) OVER w = 4 THEN sum(niq) OVER w ELSE NULL END AS ni_ttm,
       CASE WHEN count(*) OVER w = 4 AND sum(fqtr) OVER w = 10 AND count(ibq) OVER w = 4 THEN sum(ibq) OVER w ELSE NULL END AS ib_ttm,
       CASE WHEN count(*) OVER w = 4 AND sum(fqtr) OVER w = 10 AND count(cogsq) OVER w = 4 THEN sum(cogsq) OVER w ELSE CASE WHEN fqtr = 4 THEN cogsy END END AS cogs_ttm,
       ibq AS ni_qtr, saleq AS sale_qtr
FROM qs WINDOW w AS (PARTITION BY gvkey, fyr, curcdq ORDER BY datadate ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
