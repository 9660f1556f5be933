-- One stage over the orders waiting in its channel: gate, re-key, append.
SELECT id AS key, id, amount, orderDate,
       list_append(trackings, {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'APPROVED'}) AS trackings,
       payments
FROM order_docs
WHERE channel = 'payments' AND payments IS NOT NULL AND len(payments) > 0 AND trackings IS NOT NULL
