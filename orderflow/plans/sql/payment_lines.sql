-- One row per payment element with its 0-based position.
SELECT channel, id, CAST(i - 1 AS INTEGER) AS position,
       struct_extract(payments[i], 'orderId') AS pay_order_id,
       struct_extract(payments[i], 'time') AS time,
       struct_extract(payments[i], 'amount') AS amount,
       struct_extract(payments[i], 'type') AS type
FROM order_docs, unnest(generate_series(1, len(payments))) AS g(i)
