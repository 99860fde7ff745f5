-- Annual money items in USD at the fiscal year end's rate.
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
q AS (SELECT upper(tocurd) AS cur, datadate, exratd FROM fx_daily),
usd AS (SELECT datadate, exratd AS u FROM q WHERE cur = 'USD'),
qr AS (SELECT q.cur AS curcdd, q.datadate AS qdate, usd.u / q.exratd AS fx FROM q JOIN usd USING (datadate)),
fxd AS (
  SELECT curcdd, CAST(unnest(generate_series(qdate, coalesce(nxt - INTERVAL 1 DAY, qdate), INTERVAL 1 DAY)) AS DATE)
           AS date, fx
  FROM (SELECT *, lead(qdate) OVER (PARTITION BY curcdd ORDER BY qdate) AS nxt FROM qr))
SELECT fa.gvkey, fa.datadate, fa.curcd, fxd.fx, fa.sale * fxd.fx AS sale_usd, fa.at * fxd.fx AS at_usd,
       fa.ni * fxd.fx AS ni_usd, fa.ceq * fxd.fx AS ceq_usd, fa.emp
FROM fa LEFT JOIN fxd ON fxd.curcdd = fa.curcd AND fxd.date = fa.datadate
