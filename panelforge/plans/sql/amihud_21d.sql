-- Amihud illiquidity per stock-month.
WITH d0 AS (SELECT DISTINCT * FROM crsp_daily),
dl AS (
  SELECT permno, dlstdt,
         CASE WHEN dlret IS NULL AND (dlstcd = 500 OR dlstcd BETWEEN 520 AND 583) THEN -0.3 ELSE dlret END AS dlr
  FROM crsp_delist),
nm AS (
  SELECT * FROM (
    SELECT d.permno, d.date, n.shrcd, n.exchcd,
           row_number() OVER (PARTITION BY d.permno, d.date ORDER BY n.namedt DESC) AS rn
    FROM d0 d JOIN (SELECT DISTINCT * FROM crsp_names) n
      ON n.permno = d.permno AND d.date BETWEEN n.namedt AND n.nameendt) WHERE rn = 1),
lk AS (
  SELECT * FROM (
    SELECT d.permno, d.date, l.gvkey, l.liid AS iid,
           row_number() OVER (PARTITION BY d.permno, d.date ORDER BY l.linkdt DESC) AS rn
    FROM d0 d JOIN ccm_links l
      ON l.lpermno = d.permno AND l.linktype IN ('LC', 'LU', 'LS')
     AND d.date >= l.linkdt AND (l.linkenddt IS NULL OR d.date <= l.linkenddt)) WHERE rn = 1),
rf AS (SELECT year(caldt) * 12 + month(caldt) AS rmi, coalesce(t30ret, rf) AS r FROM rate_months),
v AS (
  SELECT d.*, nm.shrcd, nm.exchcd, lk.gvkey, lk.iid, dl.dlr, rf.r,
         CASE WHEN nm.exchcd = 3 AND d.date < DATE '2001-02-01' THEN d.vol / 2
              WHEN nm.exchcd = 3 AND d.date <= DATE '2001-12-31' THEN d.vol / 1.8
              WHEN nm.exchcd = 3 AND d.date < DATE '2003-12-31' THEN d.vol / 1.6
              ELSE d.vol END AS vol_adj
  FROM d0 d LEFT JOIN nm ON nm.permno = d.permno AND nm.date = d.date
            LEFT JOIN lk ON lk.permno = d.permno AND lk.date = d.date
            LEFT JOIN dl ON dl.permno = d.permno AND dl.dlstdt = d.date
            LEFT JOIN rf ON rf.rmi = year(d.date) * 12 + month(d.date)),
csd AS (
  SELECT permno, permco, date, last_day(date) AS eom, gvkey, iid, shrcd, exchcd,
         CASE WHEN prc < 0 THEN 1 ELSE 0 END AS bidask, abs(prc) AS prc,
         CASE WHEN askhi > 0 AND bidlo > 0 AND prc > 0 THEN askhi END AS prc_high,
         CASE WHEN askhi > 0 AND bidlo > 0 AND prc > 0 THEN bidlo END AS prc_low,
         abs(prc) * shrout / 1000 AS me, shrout, cfacshr,
         CASE WHEN ret IS NULL AND dlr IS NOT NULL THEN dlr ELSE (1 + ret) * (1 + coalesce(dlr, 0)) - 1 END AS ret,
         (CASE WHEN ret IS NULL AND dlr IS NOT NULL THEN dlr ELSE (1 + ret) * (1 + coalesce(dlr, 0)) - 1 END) - r / 21
           AS ret_exc,
         vol_adj AS vol, abs(prc) * vol_adj AS dolvol,
         sum(abs(prc) * shrout / 1000) OVER (PARTITION BY permco, date) AS me_company,
         CASE WHEN exchcd IN (1, 2, 3) THEN 1 ELSE 0 END AS exch_main
  FROM v),
z AS (SELECT *, sum(CASE WHEN ret = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY permno, eom) AS zero_obs FROM csd),
s AS (SELECT * FROM z WHERE ret_exc IS NOT NULL AND zero_obs < 10)
SELECT permno, eom, 1e6 * avg(CASE WHEN dolvol > 0 THEN abs(ret) / dolvol END) AS ami_21d
FROM s GROUP BY permno, eom HAVING count(*) >= 15
