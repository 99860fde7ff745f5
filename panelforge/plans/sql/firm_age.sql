-- Months since first appearance in prices or statements.
WITH m AS (SELECT DISTINCT permno, date FROM crsp_monthly),
fp AS (SELECT permno, min(date) AS fp FROM m GROUP BY permno),
fs AS (SELECT l.lpermno AS permno, min(CAST(a.first - INTERVAL 1 YEAR AS DATE)) AS fs
       FROM (SELECT DISTINCT lpermno, gvkey FROM ccm_links) l
       JOIN (SELECT gvkey, min(datadate) AS first FROM comp_annual GROUP BY gvkey) a ON a.gvkey = l.gvkey
       GROUP BY l.lpermno),
s AS (SELECT fp.permno, least(fp.fp, coalesce(fs.fs, fp.fp)) AS start FROM fp LEFT JOIN fs ON fs.permno = fp.permno)
SELECT m.permno, last_day(m.date) AS eom,
       CAST((year(m.date) * 12 + month(m.date)) - (year(s.start) * 12 + month(s.start)) AS INTEGER) AS age
FROM m JOIN s ON s.permno = m.permno
