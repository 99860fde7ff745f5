-- Usable company link valid on each daily row.
WITH d0 AS (SELECT DISTINCT permno, date FROM crsp_daily),
lk AS (
  SELECT * FROM (
    SELECT d.permno, d.date, l.gvkey, l.liid AS iid, l.linktype,
           row_number() OVER (PARTITION BY d.permno, d.date ORDER BY l.linkdt DESC) AS rn
    FROM d0 d JOIN ccm_links l
      ON l.lpermno = d.permno AND l.linktype IN ('LC', 'LU', 'LS')
     AND d.date >= l.linkdt AND (l.linkenddt IS NULL OR d.date <= l.linkenddt)) WHERE rn = 1)
SELECT d0.permno, d0.date, lk.gvkey, lk.iid, lk.linktype
FROM d0 LEFT JOIN lk ON lk.permno = d0.permno AND lk.date = d0.date
