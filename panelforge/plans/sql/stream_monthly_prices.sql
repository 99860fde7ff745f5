-- Issue-month summary of daily prices: last valid close, high, low and volume.
WITH d AS (SELECT DISTINCT * FROM comp_daily),
g AS (
  SELECT gvkey, iid, last_day(datadate) AS eom, count(DISTINCT datadate) AS n_days,
         max(CASE WHEN prccd IS NOT NULL THEN datadate END) AS last_date,
         max(prchd / coalesce(qunit, 1) / ajexdi) AS hi, min(prcld / coalesce(qunit, 1) / ajexdi) AS lo,
         sum(cshtrd) AS cshtrd
  FROM d GROUP BY 1, 2, 3),
l AS (SELECT gvkey, iid, datadate, prccd / coalesce(qunit, 1) AS prc, ajexdi FROM d WHERE prccd IS NOT NULL)
SELECT g.gvkey, g.iid, g.eom, g.n_days, g.last_date, l.prc, g.hi * l.ajexdi AS prc_high, g.lo * l.ajexdi AS prc_low,
       g.cshtrd
FROM g LEFT JOIN l ON l.gvkey = g.gvkey AND l.iid = g.iid AND l.datadate = g.last_date
