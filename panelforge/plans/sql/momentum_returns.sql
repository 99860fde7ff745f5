-- Compounded past returns over lag spans (no row at -100%).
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
  FROM m0 LEFT JOIN dl ON dl.permno = m0.permno AND dl.dmi = year(m0.date) * 12 + month(m0.date))
SELECT permno, eom,
       (SELECT CASE WHEN count(x.ret) = 1 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 0 AND m.mi - 0) AS ret_1_0,
       (SELECT CASE WHEN count(x.ret) = 2 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 2 AND m.mi - 1) AS ret_3_1,
       (SELECT CASE WHEN count(x.ret) = 5 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 5 AND m.mi - 1) AS ret_6_1,
       (SELECT CASE WHEN count(x.ret) = 11 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 11 AND m.mi - 1) AS ret_12_1,
       (SELECT CASE WHEN count(x.ret) = 5 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 11 AND m.mi - 7) AS ret_12_7,
       (SELECT CASE WHEN count(x.ret) = 12 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 23 AND m.mi - 12) AS ret_24_12,
       (SELECT CASE WHEN count(x.ret) = 24 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 35 AND m.mi - 12) AS ret_36_12,
       (SELECT CASE WHEN count(x.ret) = 48 THEN exp(sum(ln(1 + x.ret))) - 1 END
     FROM m x WHERE x.permno = m.permno AND x.mi BETWEEN m.mi - 59 AND m.mi - 12) AS ret_60_12
FROM m
