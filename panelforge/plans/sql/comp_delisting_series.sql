-- Inactive issues end at their last non-zero return; failures compound -30%.
WITH q AS (SELECT upper(tocurd) AS cur, datadate, exratd FROM fx_daily),
usd AS (SELECT datadate, exratd AS u FROM q WHERE cur = 'USD'),
qr AS (SELECT q.cur AS curcdd, q.datadate AS qdate, usd.u / q.exratd AS fx FROM q JOIN usd USING (datadate)),
fxd AS (
  SELECT curcdd, CAST(unnest(generate_series(qdate, coalesce(nxt - INTERVAL 1 DAY, qdate), INTERVAL 1 DAY)) AS DATE)
           AS date, fx
  FROM (SELECT *, lead(qdate) OVER (PARTITION BY curcdd ORDER BY qdate) AS nxt FROM qr)),
p AS (SELECT DISTINCT * FROM comp_daily WHERE prccd IS NOT NULL AND curcdd IS NOT NULL AND prcstd IN (3, 4, 10)),
ri AS (SELECT p.gvkey, p.iid, p.datadate, p.curcdd, p.prccd / coalesce(p.qunit, 1) / p.ajexdi * p.trfd AS ri_local,
              p.prccd / coalesce(p.qunit, 1) / p.ajexdi * p.trfd * fxd.fx AS ri
       FROM p LEFT JOIN fxd ON fxd.curcdd = p.curcdd AND fxd.date = p.datadate),
rets AS (
  SELECT gvkey, iid, datadate,
         ri / lag(ri) OVER w - 1 AS ret,
         CASE WHEN curcdd <> lag(curcdd) OVER w THEN ri / lag(ri) OVER w - 1
              ELSE ri_local / lag(ri_local) OVER w - 1 END AS ret_local,
         CAST(datadate - lag(datadate) OVER w AS INTEGER) AS ret_lag_dif
  FROM ri WINDOW w AS (PARTITION BY gvkey, iid ORDER BY datadate)),
sec AS (SELECT DISTINCT gvkey, iid, secstat, dlrsni FROM comp_securities),
last AS (SELECT gvkey, iid, max(datadate) AS last_date FROM rets
         WHERE ret_local IS NOT NULL AND ret_local <> 0 GROUP BY gvkey, iid),
j AS (SELECT r.*, coalesce(s.secstat = 'I', false) AS inactive, s.dlrsni, l.last_date
      FROM rets r LEFT JOIN sec s USING (gvkey, iid) LEFT JOIN last l USING (gvkey, iid))
SELECT gvkey, iid, datadate,
       CASE WHEN inactive AND datadate = last_date AND dlrsni IN ('02', '03') THEN (1 + ret) * 0.7 - 1 ELSE ret END AS ret,
       CASE WHEN inactive AND datadate = last_date AND dlrsni IN ('02', '03') THEN (1 + ret_local) * 0.7 - 1
            ELSE ret_local END AS ret_local
FROM j WHERE NOT inactive OR datadate <= last_date
