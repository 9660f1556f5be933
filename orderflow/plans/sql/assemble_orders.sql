-- One document per header row with its payment lines in line order, nulls last.
WITH lines AS (
  SELECT order_id,
         list({'orderId': order_id, 'time': paid_at, 'amount': amount, 'type': pay_type}
              ORDER BY pay_seq NULLS LAST, paid_at NULLS LAST, amount NULLS LAST, pay_type NULLS LAST) AS payments
  FROM order_payments GROUP BY order_id)
SELECT h.order_id AS key, h.order_id AS id, h.amount, h.order_date AS orderDate,
       [{'orderId': h.order_id, 'time': h.order_date, 'state': coalesce(h.initial_state, 'REQUESTED')}] AS trackings,
       coalesce(l.payments, []) AS payments
FROM order_headers h LEFT JOIN lines l USING (order_id)
