-- The distinct rows of the raw daily price file.
SELECT DISTINCT * FROM comp_daily
