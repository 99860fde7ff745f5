-- Monthly returns clipped at the month's 0.1st and 99.9th percentiles.
WITH m0 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY permno, last_day(date) ORDER BY date DESC) AS rn
    FROM (SELECT DISTINCT * FROM crsp_monthly)) WHERE rn = 1),
dl AS (
  SELECT permno, year(dlstdt) * 12 + month(dlstdt) AS dmi,
         CASE WHEN dlret IS NULL AND (dlstcd = 500 OR dlstcd BETWEEN 520 AND 583) THEN -0.3 ELSE dlret END AS dlr
  FROM crsp_delist),
m AS (
  SELECT m0.* EXCLUDE (ret), last_day(m0.date) AS eom, year(m0.date) * 12 + month(m0.date) AS mi,
         CASE WHEN m0.ret IS NULL AND dl.dlr IS NOT NULL THEN dl.dlr
              ELSE (1 + m0.ret) * (1 + coalesce(dl.dlr, 0)) - 1 END AS ret
  FROM m0 LEFT JOIN dl ON dl.permno = m0.permno AND dl.dmi = year(m0.date) * 12 + month(m0.date)),
b AS (SELECT eom, quantile_cont(ret, 0.001) AS lo, quantile_cont(ret, 0.999) AS hi
      FROM m WHERE ret IS NOT NULL GROUP BY eom)
SELECT m.permno, m.eom, m.ret,
       CASE WHEN m.ret < b.lo THEN b.lo WHEN m.ret > b.hi THEN b.hi ELSE m.ret END AS ret_w
FROM m LEFT JOIN b ON b.eom = m.eom
