-- Trailing dividends over current market equity.
WITH m0 AS (SELECT DISTINCT * FROM crsp_monthly),
d AS (SELECT permno, date, last_day(date) AS eom, year(date) * 12 + month(date) AS mi, shrout,
             abs(prc) * shrout / 1000 AS me,
             (ret - retx) * abs(lag(prc) OVER w) * lag(cfacshr) OVER w / cfacshr AS div_tot
      FROM m0 WINDOW w AS (PARTITION BY permno ORDER BY date))
SELECT a.permno, a.eom,
       (SELECT CASE WHEN count(*) = 1 AND a.me > 0 THEN sum(coalesce(x.div_tot * x.shrout / 1000, 0)) / a.me END
        FROM d x WHERE x.permno = a.permno AND x.mi BETWEEN a.mi - 0 AND a.mi) AS div1m_me,
       (SELECT CASE WHEN count(*) = 3 AND a.me > 0 THEN sum(coalesce(x.div_tot * x.shrout / 1000, 0)) / a.me END
        FROM d x WHERE x.permno = a.permno AND x.mi BETWEEN a.mi - 2 AND a.mi) AS div3m_me,
       (SELECT CASE WHEN count(*) = 6 AND a.me > 0 THEN sum(coalesce(x.div_tot * x.shrout / 1000, 0)) / a.me END
        FROM d x WHERE x.permno = a.permno AND x.mi BETWEEN a.mi - 5 AND a.mi) AS div6m_me,
       (SELECT CASE WHEN count(*) = 12 AND a.me > 0 THEN sum(coalesce(x.div_tot * x.shrout / 1000, 0)) / a.me END
        FROM d x WHERE x.permno = a.permno AND x.mi BETWEEN a.mi - 11 AND a.mi) AS div12m_me
FROM d a
