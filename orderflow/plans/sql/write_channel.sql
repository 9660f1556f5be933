-- The orders channel's typed rows as written and read back.
SELECT key, id, amount, orderDate, trackings, payments FROM order_docs WHERE channel = 'orders'
