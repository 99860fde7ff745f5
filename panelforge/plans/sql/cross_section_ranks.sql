-- Rank and z-rank of market equity within each calendar month.
WITH m AS (SELECT DISTINCT permno, date, abs(prc) * shrout / 1000 AS me FROM crsp_monthly),
r AS (SELECT *, CASE WHEN me IS NOT NULL THEN
                 rank() OVER (PARTITION BY last_day(date) ORDER BY me ASC NULLS LAST) END AS rk
      FROM m),
s AS (SELECT *, avg(rk) OVER (PARTITION BY last_day(date)) AS mr,
             stddev_samp(rk) OVER (PARTITION BY last_day(date)) AS sr,
             count(rk) OVER (PARTITION BY last_day(date)) AS nr
      FROM r)
SELECT permno, date, me, CAST(rk AS INTEGER) AS rank,
       CASE WHEN nr >= 2 AND sr > 0 THEN (rk - mr) / sr END AS z
FROM s
