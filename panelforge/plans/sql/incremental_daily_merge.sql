-- After all yearly deliveries: one row per key, the distinct rows.
SELECT DISTINCT gvkey, iid, datadate, prccd, cshtrd, curcdd FROM comp_daily
