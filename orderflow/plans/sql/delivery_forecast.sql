-- Orders under way with the median and ninth decile of what delivered orders took from the same state.
WITH entries AS (
  SELECT trackings[i] AS entry,
         list_filter(list_slice(trackings, i + 1, len(trackings)), lambda e: struct_extract(e, 'state') = 'SHIPMENT_DELIVERED')[1] AS delivery
  FROM order_docs, unnest(generate_series(1, len(trackings))) AS g(i)),
times AS (
  SELECT struct_extract(entry, 'state') AS state,
         epoch_us(struct_extract(delivery, 'time')) - epoch_us(struct_extract(entry, 'time')) AS micros
  FROM entries),
ranked AS (
  SELECT state, micros, row_number() OVER (PARTITION BY state ORDER BY micros) AS rank, count(*) OVER (PARTITION BY state) AS n
  FROM times WHERE state <> 'SHIPMENT_DELIVERED' AND micros IS NOT NULL),
took AS (
  SELECT state, min(micros) FILTER (WHERE 2 * rank >= n) AS half, min(micros) FILTER (WHERE 10 * rank >= 9 * n) AS most
  FROM ranked GROUP BY state),
orders AS (
  SELECT channel, key, id, struct_extract(trackings[len(trackings)], 'state') AS state, struct_extract(trackings[len(trackings)], 'time') AS since
  FROM order_docs
  WHERE trackings IS NOT NULL AND channel <> 'completed'
    AND (channel <> 'orders' OR coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false))
    AND (channel NOT IN ('orders', 'frauds', 'payments') OR (payments IS NOT NULL AND len(payments) > 0)))
SELECT channel, key, id, state, since, since + to_microseconds(half) AS expected_at, since + to_microseconds(most) AS latest_at
FROM orders LEFT JOIN took USING (state)
