-- Gap-free month grid per security.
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
span AS (SELECT permno, min(mi) AS a, max(mi) AS b FROM m GROUP BY permno),
g AS (SELECT permno, unnest(range(a, b + 1)) AS mi FROM span)
SELECT g.permno,
       last_day(make_date(CAST((g.mi - 1) // 12 AS INTEGER), CAST(g.mi - 12 * ((g.mi - 1) // 12) AS INTEGER), 1)) AS eom,
       CASE WHEN m.permno IS NULL THEN 1 ELSE 0 END AS obs_miss,
       CASE WHEN m.permno IS NULL THEN NULL WHEN m.ret = 0 THEN 1 ELSE 0 END AS ret_zero,
       m.ret
FROM g LEFT JOIN m ON m.permno = g.permno AND m.mi = g.mi
