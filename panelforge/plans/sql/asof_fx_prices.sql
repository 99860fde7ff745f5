-- Daily global closes in USD at the latest rate on or before the date.
WITH q AS (SELECT upper(tocurd) AS cur, datadate, exratd FROM fx_daily),
usd AS (SELECT datadate, exratd AS u FROM q WHERE cur = 'USD'),
qr AS (SELECT q.cur AS curcdd, q.datadate AS qdate, usd.u / q.exratd AS fx FROM q JOIN usd USING (datadate)),
fxd AS (
  SELECT curcdd, CAST(unnest(generate_series(qdate, coalesce(nxt - INTERVAL 1 DAY, qdate), INTERVAL 1 DAY)) AS DATE)
           AS date, fx
  FROM (SELECT *, lead(qdate) OVER (PARTITION BY curcdd ORDER BY qdate) AS nxt FROM qr)),
p AS (SELECT DISTINCT gvkey, iid, datadate, curcdd, prccd, qunit FROM comp_daily)
SELECT p.gvkey, p.iid, p.datadate, qr.fx, p.prccd / coalesce(p.qunit, 1) * qr.fx AS prc_usd
FROM p ASOF LEFT JOIN qr ON p.curcdd = qr.curcdd AND p.datadate >= qr.qdate
