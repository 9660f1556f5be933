-- Payment elements timed before their order was placed.
SELECT channel, id, CAST(i - 1 AS INTEGER) AS position, orderDate,
       struct_extract(payments[i], 'time') AS time,
       epoch_us(orderDate) - epoch_us(struct_extract(payments[i], 'time')) AS early_us
FROM order_docs, unnest(generate_series(1, len(payments))) AS g(i)
WHERE payments[i] IS NOT NULL AND orderDate IS NOT NULL
  AND struct_extract(payments[i], 'time') < orderDate
