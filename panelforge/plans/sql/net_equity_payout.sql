-- Log total-return growth minus log market-equity growth.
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
s AS (SELECT permno, eom, mi, abs(prc) * shrout / 1000 AS me,
             exp(sum(ln(1 + coalesce(ret, 0))) OVER (PARTITION BY permno ORDER BY mi
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS ri
      FROM m)
SELECT a.permno, a.eom,
       CASE WHEN a.ri > 0 AND b1.ri > 0 AND a.me > 0 AND b1.me > 0 THEN ln(a.ri / b1.ri) - ln(a.me / b1.me) END AS eqnpo_1m,
       CASE WHEN a.ri > 0 AND b3.ri > 0 AND a.me > 0 AND b3.me > 0 THEN ln(a.ri / b3.ri) - ln(a.me / b3.me) END AS eqnpo_3m,
       CASE WHEN a.ri > 0 AND b6.ri > 0 AND a.me > 0 AND b6.me > 0 THEN ln(a.ri / b6.ri) - ln(a.me / b6.me) END AS eqnpo_6m,
       CASE WHEN a.ri > 0 AND b12.ri > 0 AND a.me > 0 AND b12.me > 0 THEN ln(a.ri / b12.ri) - ln(a.me / b12.me) END AS eqnpo_12m
FROM s a
LEFT JOIN s b1 ON b1.permno = a.permno AND b1.mi = a.mi - 1
LEFT JOIN s b3 ON b3.permno = a.permno AND b3.mi = a.mi - 3
LEFT JOIN s b6 ON b6.permno = a.permno AND b6.mi = a.mi - 6
LEFT JOIN s b12 ON b12.permno = a.permno AND b12.mi = a.mi - 12
