-- One-year growth of assets and sales on the month grid.
WITH c AS (
  SELECT DISTINCT * FROM comp_annual
  WHERE consol = 'C' AND ((popsrc = 'D' AND datafmt = 'STD') OR (popsrc = 'I' AND datafmt = 'HIST_STD'))
    AND indfmt IN ('INDL', 'FS')),
k AS (SELECT *, count(*) OVER (PARTITION BY gvkey, datadate) AS n_cand,
             row_number() OVER (PARTITION BY gvkey, datadate
                                ORDER BY CASE WHEN indfmt = 'INDL' THEN 0 ELSE 1 END,
                                         CASE WHEN popsrc = 'D' THEN 0 ELSE 1 END) AS rn
      FROM c),
fa AS (SELECT * EXCLUDE (ni, n_cand, rn),
              CASE WHEN popsrc = 'I' THEN ib + coalesce(xi, 0) + coalesce("do", 0) ELSE ni END AS ni,
              year(datadate) * 12 + month(datadate) AS mi
       FROM k WHERE n_cand <= 2 AND rn = 1),
span AS (SELECT gvkey, min(mi) AS a, max(mi) AS b FROM fa GROUP BY gvkey),
g AS (SELECT gvkey, unnest(range(a, b + 1)) AS mi FROM span),
p AS (SELECT g.gvkey, g.mi, fa.curcd, fa.at, fa.sale, fa.gvkey IS NOT NULL AS have
      FROM g LEFT JOIN fa ON fa.gvkey = g.gvkey AND fa.mi = g.mi)
SELECT a.gvkey, last_day(make_date(CAST((a.mi - 1) // 12 AS INTEGER), CAST(a.mi - 12 * ((a.mi - 1) // 12) AS INTEGER), 1)) AS datadate,
       CASE WHEN a.have AND b.curcd = a.curcd AND b.at > 0 THEN a.at / b.at - 1 END AS at_gr1,
       CASE WHEN a.have AND b.curcd = a.curcd AND b.sale > 0 THEN a.sale / b.sale - 1 END AS sale_gr1
FROM p a LEFT JOIN p b ON b.gvkey = a.gvkey AND b.mi = a.mi - 12
