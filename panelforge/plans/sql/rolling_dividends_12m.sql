-- Trailing twelve calendar months' sum and count of implied dividends.
WITH m AS (SELECT DISTINCT * FROM crsp_monthly),
d AS (SELECT permno, date, year(date) * 12 + month(date) AS mi,
             (ret - retx) * abs(lag(prc) OVER w) * lag(cfacshr) OVER w / cfacshr AS div_tot
      FROM m WINDOW w AS (PARTITION BY permno ORDER BY date))
SELECT a.permno, a.date,
       CASE WHEN count(b.div_tot) > 0 THEN sum(b.div_tot) END AS div12,
       CAST(count(b.div_tot) AS INTEGER) AS n12
FROM d a LEFT JOIN d b ON a.permno = b.permno AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.permno, a.date
