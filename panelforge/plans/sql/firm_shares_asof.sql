-- Latest reported shares and split factor, valid up to 12 months.
WITH rep0 AS (
  SELECT gvkey, datadate AS rdate, csho AS c, ajex AS a, 1 AS pri FROM comp_annual
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'
  UNION ALL
  SELECT gvkey, datadate, cshoq, ajexq, 0 FROM comp_quarterly
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'),
rep AS (SELECT * FROM rep0 QUALIFY row_number() OVER (PARTITION BY gvkey, rdate ORDER BY pri) = 1),
d AS (SELECT DISTINCT gvkey, datadate FROM comp_daily),
j AS (SELECT d.gvkey, d.datadate, r.c, r.a, r.rdate FROM d ASOF LEFT JOIN rep r
      ON d.gvkey = r.gvkey AND d.datadate >= r.rdate)
SELECT gvkey, datadate,
       CASE WHEN datadate < last_day(rdate + INTERVAL 12 MONTH) THEN c END AS csho_fund,
       CASE WHEN datadate < last_day(rdate + INTERVAL 12 MONTH) THEN a END AS ajex_fund
FROM j
