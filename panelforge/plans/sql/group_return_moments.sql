-- Cross-sectional mean, sample sd and adjusted sample skewness of monthly returns.
WITH m AS (SELECT DISTINCT * FROM crsp_monthly WHERE ret IS NOT NULL),
s AS (SELECT last_day(date) AS month_end, count(*) AS n, avg(ret) AS mean, stddev_samp(ret) AS sd
      FROM m GROUP BY 1)
SELECT s.month_end, s.n, s.mean, CASE WHEN s.n >= 2 THEN s.sd END AS sd,
       CASE WHEN s.n >= 3 AND s.sd > 0
            THEN s.n / ((s.n - 1) * (s.n - 2)) * sum(power((m.ret - s.mean) / s.sd, 3)) END AS skew
FROM s JOIN m ON last_day(m.date) = s.month_end
GROUP BY s.month_end, s.n, s.mean, s.sd
