-- One row per price row and failed check.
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
moves AS (SELECT gvkey, iid, datadate, ret_local AS r, lead(ret_local) OVER (PARTITION BY gvkey, iid ORDER BY datadate) AS s FROM rets),
d AS (
  SELECT d.*, fxd.fx, r, s FROM (SELECT DISTINCT * FROM comp_daily) d
  LEFT JOIN fxd ON fxd.curcdd = d.curcdd AND fxd.date = d.datadate
  LEFT JOIN moves ON moves.gvkey = d.gvkey AND moves.iid = d.iid AND moves.datadate = d.datadate),
failed AS (
  SELECT *, 'price' AS "check" FROM d WHERE prccd IS NULL OR prccd <= 0
  UNION ALL SELECT *, 'currency' FROM d WHERE curcdd IS NULL
  UNION ALL SELECT *, 'rate' FROM d WHERE curcdd IS NOT NULL AND fx IS NULL
  UNION ALL SELECT *, 'factor' FROM d WHERE ajexdi IS NULL OR ajexdi <= 0 OR trfd IS NULL OR trfd <= 0
  UNION ALL SELECT *, 'unit' FROM d WHERE qunit <= 0
  UNION ALL SELECT *, 'range' FROM d WHERE prchd < prcld
  UNION ALL SELECT *, 'outside' FROM d WHERE prchd >= prcld AND (prccd < prcld OR prccd > prchd)
  UNION ALL SELECT *, 'reversal' FROM d WHERE (r > 3 OR s > 3) AND (1 + r) * (1 + s) - 1 < 0.5)
SELECT gvkey, iid, datadate, "check", prccd, curcdd FROM failed
