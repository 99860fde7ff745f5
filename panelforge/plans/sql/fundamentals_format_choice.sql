-- One annual statement per firm and date, industrial format first.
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
       FROM k WHERE n_cand <= 2 AND rn = 1)
SELECT gvkey, datadate, indfmt, curcd, sale, "at", ni FROM fa
