-- Rows whose history breaks the lifecycle order or whose times run backwards,
-- with the first offending (later) position.
WITH d AS (SELECT row_number() OVER () AS rid, channel, key, id, trackings FROM order_docs),
ord(state, nxt) AS (VALUES ('REQUESTED', 'VALIDATED'), ('VALIDATED', 'LOW_FRAUD'), ('LOW_FRAUD', 'APPROVED'),
  ('APPROVED', 'SHIPMENT_PREPARED'), ('SHIPMENT_PREPARED', 'SHIPMENT_DISPATCHED'),
  ('SHIPMENT_DISPATCHED', 'SHIPMENT_DELIVERED'), ('SHIPMENT_DELIVERED', 'REQUESTED')),
p AS (SELECT rid, channel, key, id, i AS pos, trackings[i] AS a, trackings[i + 1] AS b
      FROM d, unnest(generate_series(1, len(trackings) - 1)) AS g(i)),
flags AS (
  SELECT p.*, (o.nxt IS NULL OR struct_extract(b, 'state') IS NULL OR struct_extract(b, 'state') <> o.nxt) AS state_break,
         coalesce(struct_extract(b, 'time') < struct_extract(a, 'time'), false) AS time_break
  FROM p LEFT JOIN ord o ON o.state = struct_extract(p.a, 'state')
  WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT channel, key, id, 'STATE_ORDER' AS problem, CAST(min(pos) AS INTEGER) AS position
FROM flags WHERE state_break GROUP BY rid, channel, key, id
UNION ALL
SELECT channel, key, id, 'TIME_ORDER' AS problem, CAST(min(pos) AS INTEGER) AS position
FROM flags WHERE time_break GROUP BY rid, channel, key, id
