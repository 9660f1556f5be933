-- Every row with one CONFIRMED entry appended (a null history stays null).
SELECT channel, key, id, amount, orderDate,
       CASE WHEN trackings IS NULL THEN NULL
            ELSE list_append(trackings, {'orderId': id, 'time': TIMESTAMPTZ '2024-10-05 15:04:05+00', 'state': 'CONFIRMED'}) END AS trackings,
       payments
FROM order_docs
