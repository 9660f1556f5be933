-- One row per history element, with its 0-based position.
SELECT channel, key, id, CAST(i - 1 AS INTEGER) AS position,
       struct_extract(trackings[i], 'orderId') AS order_id,
       struct_extract(trackings[i], 'time') AS time,
       struct_extract(trackings[i], 'state') AS state
FROM order_docs, unnest(generate_series(1, len(trackings))) AS g(i)
