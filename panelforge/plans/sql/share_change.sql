-- Growth of split-adjusted shares over 1, 3, 6, 12 months.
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
s AS (SELECT permno, eom, mi, shrout * cfacshr AS s FROM m)
SELECT a.permno, a.eom,
       a.s / CASE WHEN b1.s > 0 THEN b1.s END - 1 AS chcsho_1m,
       a.s / CASE WHEN b3.s > 0 THEN b3.s END - 1 AS chcsho_3m,
       a.s / CASE WHEN b6.s > 0 THEN b6.s END - 1 AS chcsho_6m,
       a.s / CASE WHEN b12.s > 0 THEN b12.s END - 1 AS chcsho_12m
FROM s a
LEFT JOIN s b1 ON b1.permno = a.permno AND b1.mi = a.mi - 1
LEFT JOIN s b3 ON b3.permno = a.permno AND b3.mi = a.mi - 3
LEFT JOIN s b6 ON b6.permno = a.permno AND b6.mi = a.mi - 6
LEFT JOIN s b12 ON b12.permno = a.permno AND b12.mi = a.mi - 12
