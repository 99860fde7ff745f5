-- US monthly security file.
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
nm AS (
  SELECT * FROM (
    SELECT m.permno, m.date, n.shrcd, n.exchcd, n.siccd,
           row_number() OVER (PARTITION BY m.permno, m.date ORDER BY n.namedt DESC) AS rn
    FROM m JOIN (SELECT DISTINCT * FROM crsp_names) n
      ON n.permno = m.permno AND m.date BETWEEN n.namedt AND n.nameendt) WHERE rn = 1),
lk AS (
  SELECT * FROM (
    SELECT m.permno, m.date, l.gvkey, l.liid AS iid,
           row_number() OVER (PARTITION BY m.permno, m.date ORDER BY l.linkdt DESC) AS rn
    FROM m JOIN ccm_links l
      ON l.lpermno = m.permno AND l.linktype IN ('LC', 'LU', 'LS')
     AND m.date >= l.linkdt AND (l.linkenddt IS NULL OR m.date <= l.linkenddt)) WHERE rn = 1),
rf AS (SELECT year(caldt) * 12 + month(caldt) AS rmi, coalesce(t30ret, rf) AS r FROM rate_months),
csm AS (
  SELECT m.permno, m.permco, m.eom, m.mi, m.date, lk.gvkey, lk.iid, nm.shrcd, nm.exchcd, nm.siccd,
         CASE WHEN m.prc < 0 THEN 1 ELSE 0 END AS bidask, abs(m.prc) AS prc, m.shrout,
         abs(m.prc) * m.shrout / 1000 AS me, m.ret, m.retx, m.ret - rf.r AS ret_exc,
         m.vol * 100 AS vol, abs(m.prc) * m.vol * 100 AS dolvol,
         sum(abs(m.prc) * m.shrout / 1000) OVER (PARTITION BY m.permco, m.eom) AS me_company,
         CASE WHEN nm.exchcd IN (1, 2, 3) THEN 1 ELSE 0 END AS exch_main, m.cfacshr
  FROM m LEFT JOIN nm ON nm.permno = m.permno AND nm.date = m.date
         LEFT JOIN lk ON lk.permno = m.permno AND lk.date = m.date
         LEFT JOIN rf ON rf.rmi = m.mi)
SELECT permno, permco, eom, gvkey, iid, shrcd, exchcd, siccd, bidask, prc, shrout, me, ret, retx, ret_exc,
       vol, dolvol, me_company, exch_main
FROM csm
