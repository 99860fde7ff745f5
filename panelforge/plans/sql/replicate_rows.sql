-- n = floor(dlstcd/100) - 1 numbered copies of each delisting row.
SELECT d.permno, CAST(g.copy AS INTEGER) AS copy
FROM crsp_delist d, LATERAL (SELECT unnest(range(1, CAST(floor(d.dlstcd / 100) AS BIGINT))) AS copy) g
WHERE floor(d.dlstcd / 100) - 1 >= 1
