-- Country of each exchange (or multi_national) and the main-exchange flag.
SELECT exchg,
       CASE WHEN count(DISTINCT excntry) > 1 THEN 'multi_national' ELSE min(excntry) END AS excntry,
       CASE WHEN count(DISTINCT excntry) > 1
              OR exchg IN (0, 1, 2, 3, 4, 13, 15, 16, 17, 18, 19, 20, 21, 127, 150, 157, 229, 263, 269,
                           281, 283, 290, 320, 326, 341, 342, 347, 348, 349, 352) THEN 0 ELSE 1 END AS exch_main
FROM comp_securities
GROUP BY exchg
