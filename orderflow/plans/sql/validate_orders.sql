-- One stage over the orders waiting in its channel: gate, re-key, append.
SELECT id AS key, id, amount, orderDate,
       list_append(trackings, {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'VALIDATED'}) AS trackings,
       payments
FROM order_docs
WHERE channel = 'orders' AND trackings IS NOT NULL AND len(trackings) > 0 AND trackings[1] IS NOT NULL AND coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false)
