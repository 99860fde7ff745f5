-- Dividend per share implied by total and price-only returns.
WITH m AS (SELECT DISTINCT * FROM crsp_monthly)
SELECT permno, date,
       (ret - retx) * abs(lag(prc) OVER w) * lag(cfacshr) OVER w / cfacshr AS div_tot
FROM m WINDOW w AS (PARTITION BY permno ORDER BY date)
