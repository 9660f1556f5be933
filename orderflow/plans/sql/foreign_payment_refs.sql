-- Payment elements naming another order than their document.
SELECT channel, id, CAST(i - 1 AS INTEGER) AS position,
       struct_extract(payments[i], 'orderId') AS pay_order_id,
       struct_extract(payments[i], 'amount') AS amount
FROM order_docs, unnest(generate_series(1, len(payments))) AS g(i)
WHERE payments[i] IS NOT NULL AND struct_extract(payments[i], 'orderId') IS DISTINCT FROM id
