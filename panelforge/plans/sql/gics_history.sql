-- GICS spells; an open last spell ends on 2022-12-31.
SELECT DISTINCT gvkey, indfrom, coalesce(indthru, DATE '2022-12-31') AS indthru, gsubind AS gics
FROM comp_gics
