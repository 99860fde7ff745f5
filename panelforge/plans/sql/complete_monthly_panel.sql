-- Annual statements on a gap-free month grid per firm.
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
g AS (SELECT gvkey, unnest(range(a, b + 1)) AS mi FROM span)
SELECT g.gvkey, last_day(make_date(CAST((g.mi - 1) // 12 AS INTEGER), CAST(g.mi - 12 * ((g.mi - 1) // 12) AS INTEGER), 1)) AS month_end,
       CASE WHEN fa.gvkey IS NULL THEN 0 ELSE 1 END AS data_available, fa.at, fa.sale
FROM g LEFT JOIN fa ON fa.gvkey = g.gvkey AND fa.mi = g.mi
