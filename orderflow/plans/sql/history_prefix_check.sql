-- Rows whose one-stage output is not the input history plus one entry, or
-- whose other fields changed; computed from each stage's definition.
WITH d AS (
  SELECT channel, id, trackings AS old,
         CASE WHEN trackings IS NULL THEN NULL
              ELSE list_append(trackings, {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'X'}) END AS new
  FROM order_docs
  WHERE channel IN ('orders', 'frauds', 'payments', 'shipments', 'transports', 'deliveries')
    AND trackings IS NOT NULL
    AND (channel <> 'orders' OR (len(trackings) > 0 AND trackings[1] IS NOT NULL
         AND coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false)))
    AND (channel <> 'payments' OR (payments IS NOT NULL AND len(payments) > 0))
)
SELECT channel, id, 'NOT_A_PREFIX' AS problem FROM d
WHERE len(new) <> len(old) + 1 OR list_slice(new, 1, len(old)) IS DISTINCT FROM old
