-- The ten keys with the most rows and their share of all rows.
WITH k AS (SELECT key, count(*) AS records FROM order_wire WHERE key IS NOT NULL GROUP BY key),
n AS (SELECT count(*) AS total FROM order_wire)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank, key, records,
       records / total AS share
FROM k, n ORDER BY records DESC, key ASC LIMIT 10
