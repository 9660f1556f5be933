-- Every record a stage writes: rows enter at the stage reading their channel
-- and move on while they pass; each stage appends its own entry.
WITH RECURSIVE s(seq, reads, writes, state) AS (VALUES
  (1, 'orders', 'frauds', 'VALIDATED'), (2, 'frauds', 'payments', 'LOW_FRAUD'),
  (3, 'payments', 'shipments', 'APPROVED'), (4, 'shipments', 'transports', 'SHIPMENT_PREPARED'),
  (5, 'transports', 'deliveries', 'SHIPMENT_DISPATCHED'), (6, 'deliveries', 'completed', 'SHIPMENT_DELIVERED')),
w(seq, key, id, amount, orderDate, trackings, payments) AS (
  SELECT s.seq, d.id, d.id, d.amount, d.orderDate,
         list_append(d.trackings, {'orderId': d.id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': s.state}), d.payments
  FROM order_docs d JOIN s ON s.reads = d.channel
  WHERE d.trackings IS NOT NULL
    AND (s.seq <> 1 OR (len(d.trackings) > 0 AND d.trackings[1] IS NOT NULL
         AND coalesce(struct_extract(d.trackings[1], 'state') = 'REQUESTED', false)))
    AND (s.seq <> 3 OR (d.payments IS NOT NULL AND len(d.payments) > 0))
  UNION ALL
  SELECT s.seq, w.id, w.id, w.amount, w.orderDate,
         list_append(w.trackings, {'orderId': w.id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': s.state}), w.payments
  FROM w JOIN s ON s.seq = w.seq + 1
  WHERE s.seq <> 3 OR (w.payments IS NOT NULL AND len(w.payments) > 0)
)
SELECT s.writes AS channel, w.key, w.id, w.amount, w.orderDate, w.trackings, w.payments
FROM w JOIN s USING (seq)
