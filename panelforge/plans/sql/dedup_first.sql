-- One row per (permno, date): the first by (prc, vol, ret), NULLs first.
SELECT permno, date, prc, ret, vol FROM (
  SELECT *, row_number() OVER (PARTITION BY permno, date
                               ORDER BY prc ASC NULLS FIRST, vol ASC NULLS FIRST, ret ASC NULLS FIRST) AS rn
  FROM crsp_daily) WHERE rn = 1
