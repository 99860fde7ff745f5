-- Day by day: the domestic code, else the global one; then unbroken runs of days with one code.
WITH spells AS (
  SELECT gvkey, indfrom, coalesce(indthru, DATE '2022-12-31') AS indthru, gsubind, 0 AS file FROM comp_gics
  UNION ALL
  SELECT gvkey, indfrom, coalesce(indthru, DATE '2022-12-31'), gsubind, 1 FROM comp_gics_global),
days AS (
  SELECT gvkey, CAST(unnest(generate_series(indfrom, indthru, INTERVAL 1 DAY)) AS DATE) AS day, gsubind, file, indfrom FROM spells),
chosen AS (
  SELECT gvkey, day, gsubind FROM days
  QUALIFY row_number() OVER (PARTITION BY gvkey, day ORDER BY file, indfrom DESC) = 1),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY gvkey, gsubind ORDER BY day) AS INTEGER) AS run FROM chosen)
SELECT gvkey, min(day) AS indfrom, max(day) AS indthru, gsubind AS gics FROM runs GROUP BY gvkey, gsubind, run
