-- Same-month and other-month average past returns.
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
       (SELECT CASE WHEN count(*) = 1 THEN avg(x.ret) END FROM m x
        WHERE x.permno = m.permno AND m.mi - x.mi IN (11)) AS seas_1_1an,
       (SELECT CASE WHEN count(*) = 11 THEN avg(x.ret) END FROM m x
        WHERE x.permno = m.permno AND m.mi - x.mi IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS seas_1_1na,
       (SELECT CASE WHEN count(*) = 4 THEN avg(x.ret) END FROM m x
        WHERE x.permno = m.permno AND m.mi - x.mi IN (23, 35, 47, 59)) AS seas_2_5an,
       (SELECT CASE WHEN count(*) = 44 THEN avg(x.ret) END FROM m x
        WHERE x.permno = m.permno AND m.mi - x.mi IN (12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 48, 49, 50, 51, 52, 53, 54, 55, 56, 57, 58)) AS seas_2_5na
FROM m
