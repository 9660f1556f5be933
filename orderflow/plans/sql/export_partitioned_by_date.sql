-- Completed orders of a lifecycle run with their UTC order day.
SELECT CAST(orderDate AS DATE) AS day, id AS key, id, amount, orderDate,
       list_concat(trackings, [
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'VALIDATED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'LOW_FRAUD'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'APPROVED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_PREPARED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_DISPATCHED'},
         {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'SHIPMENT_DELIVERED'}]) AS trackings,
       payments
FROM order_docs
WHERE channel = 'orders'
  AND trackings IS NOT NULL AND len(trackings) > 0 AND trackings[1] IS NOT NULL
  AND coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false)
  AND payments IS NOT NULL AND len(payments) > 0
