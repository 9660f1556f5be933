-- Consecutive state pairs over all histories and the rows containing each.
WITH d AS (SELECT row_number() OVER () AS rid, trackings FROM order_docs),
p AS (SELECT rid, trackings[i] AS a, trackings[i + 1] AS b
      FROM d, unnest(generate_series(1, len(trackings) - 1)) AS g(i))
SELECT struct_extract(a, 'state') AS from_state, struct_extract(b, 'state') AS to_state,
       count(*) AS transitions, count(DISTINCT rid) AS orders
FROM p WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
