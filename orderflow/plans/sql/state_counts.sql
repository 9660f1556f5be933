-- History entries per (channel, state) and the rows holding that state.
WITH d AS (SELECT row_number() OVER () AS rid, channel, trackings FROM order_docs),
e AS (SELECT rid, channel, trackings[i] AS t FROM d, unnest(generate_series(1, len(trackings))) AS g(i))
SELECT channel, struct_extract(t, 'state') AS state, count(*) AS entries, count(DISTINCT rid) AS orders
FROM e WHERE t IS NOT NULL GROUP BY 1, 2
