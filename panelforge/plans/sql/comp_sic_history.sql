-- SIC and NAICS from annual filings, each valid until the day before the next filing.
WITH a AS (
  SELECT gvkey, datadate, sich, naicsh,
         row_number() OVER (PARTITION BY gvkey, datadate
                            ORDER BY CASE WHEN popsrc = 'D' THEN 0 ELSE 1 END, sich DESC NULLS LAST) AS rn
  FROM comp_annual
  WHERE indfmt = 'INDL' AND datafmt IN ('STD', 'HIST_STD') AND consol = 'C')
SELECT gvkey, datadate,
       coalesce(CAST(lead(datadate) OVER (PARTITION BY gvkey ORDER BY datadate) - INTERVAL 1 DAY AS DATE),
                datadate) AS valid_to,
       sich AS sic, naicsh AS naics
FROM a WHERE rn = 1
