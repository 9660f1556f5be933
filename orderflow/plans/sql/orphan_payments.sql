-- Payment lines whose order has no header.
SELECT order_id, pay_seq, paid_at, amount, pay_type FROM order_payments p
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = p.order_id)
