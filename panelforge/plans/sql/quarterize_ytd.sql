-- Quarterly items from year-to-date items where missing.
WITH q0 AS (SELECT DISTINCT * FROM comp_quarterly WHERE indfmt = 'INDL' AND consol = 'C'),
qs AS (SELECT * FROM q0 QUALIFY row_number() OVER (PARTITION BY gvkey, datadate ORDER BY datafmt, popsrc) = 1)
SELECT a.gvkey, a.datadate, a.fyearq, a.fqtr,
       coalesce(a.oancfq, CASE WHEN a.fqtr = 1 THEN a.oancfy ELSE a.oancfy - b.oancfy END) AS oancfq,
       coalesce(a.capxq, CASE WHEN a.fqtr = 1 THEN a.capxy ELSE a.capxy - b.capxy END) AS capxq,
       coalesce(a.dvq, CASE WHEN a.fqtr = 1 THEN a.dvy ELSE a.dvy - b.dvy END) AS dvq
FROM qs a LEFT JOIN qs b ON b.gvkey = a.gvkey AND b.fyr = a.fyr AND b.fyearq = a.fyearq AND b.fqtr = a.fqtr - 1
