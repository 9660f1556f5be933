-- Seconds between consecutive entries whose states are adjacent in the lifecycle.
WITH p AS (SELECT trackings[i] AS a, trackings[i + 1] AS b
           FROM order_docs, unnest(generate_series(1, len(trackings) - 1)) AS g(i)),
adj(f, t) AS (VALUES ('REQUESTED', 'VALIDATED'), ('VALIDATED', 'LOW_FRAUD'), ('LOW_FRAUD', 'APPROVED'),
  ('APPROVED', 'SHIPMENT_PREPARED'), ('SHIPMENT_PREPARED', 'SHIPMENT_DISPATCHED'),
  ('SHIPMENT_DISPATCHED', 'SHIPMENT_DELIVERED')),
x AS (SELECT struct_extract(a, 'state') AS from_state, struct_extract(b, 'state') AS to_state,
             (epoch_us(struct_extract(b, 'time')) - epoch_us(struct_extract(a, 'time'))) / 1e6 AS s
      FROM p JOIN adj ON adj.f = struct_extract(a, 'state') AND adj.t = struct_extract(b, 'state')
      WHERE a IS NOT NULL AND b IS NOT NULL
        AND struct_extract(a, 'time') IS NOT NULL AND struct_extract(b, 'time') IS NOT NULL)
SELECT from_state, to_state, count(*) AS transitions, avg(s) AS mean_s, min(s) AS min_s, max(s) AS max_s
FROM x GROUP BY 1, 2
