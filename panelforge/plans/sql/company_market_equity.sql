-- Market equity per share class and summed over the company's classes on the same date.
WITH m AS (SELECT DISTINCT permno, permco, date, abs(prc) * shrout / 1000 AS me FROM crsp_monthly)
SELECT permno, permco, date, me, sum(me) OVER (PARTITION BY permco, date) AS me_company FROM m
