-- Annual statements usable 4 to 18 months after the fiscal year end.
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
n AS (SELECT gvkey, datadate, mi, "at", sale,
             least(mi + 18, coalesce(lead(mi) OVER (PARTITION BY gvkey ORDER BY datadate) + 4, mi + 18)) AS stop
      FROM fa),
e AS (SELECT gvkey, datadate, "at", sale, unnest(range(mi + 4, stop)) AS m FROM n WHERE stop > mi + 4)
SELECT gvkey, last_day(make_date(CAST((m - 1) // 12 AS INTEGER), CAST(m - 12 * ((m - 1) // 12) AS INTEGER), 1)) AS public_date, datadate, "at", sale FROM e
