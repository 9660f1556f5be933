-- Orders waiting in intermediate channels carried on from the stage reading their channel.
WITH d AS (
  SELECT *, CASE channel WHEN 'frauds' THEN 2 WHEN 'payments' THEN 3 WHEN 'shipments' THEN 4
                         WHEN 'transports' THEN 5 WHEN 'deliveries' THEN 6 END AS first_entry
  FROM order_docs WHERE channel IN ('frauds', 'payments', 'shipments', 'transports', 'deliveries')
)
SELECT id AS key, id, amount, orderDate,
       list_concat(trackings, list_slice([
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'VALIDATED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'LOW_FRAUD'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'APPROVED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_PREPARED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_DISPATCHED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_DELIVERED'}], first_entry, 6)) AS trackings,
       payments
FROM d
WHERE trackings IS NOT NULL
  AND (channel NOT IN ('frauds', 'payments') OR (payments IS NOT NULL AND len(payments) > 0))
