-- Documents assembled from headers and payment lines, as keyed wire JSON.
WITH lines AS (
  SELECT order_id,
         list({'orderId': order_id, 'time': paid_at, 'amount': amount, 'type': pay_type}
              ORDER BY pay_seq NULLS LAST, paid_at NULLS LAST, amount NULLS LAST, pay_type NULLS LAST) AS payments
  FROM order_payments GROUP BY order_id)
, d AS (
SELECT h.order_id AS key, h.order_id AS id, h.amount, h.order_date AS orderDate,
       [{'orderId': h.order_id, 'time': h.order_date, 'state': coalesce(h.initial_state, 'REQUESTED')}] AS trackings,
       coalesce(l.payments, []) AS payments
FROM order_headers h LEFT JOIN lines l USING (order_id))
SELECT key,
  '{"id":' || coalesce(to_json(id)::VARCHAR, 'null')
  || ',"amount":' || coalesce(regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '0+$', ''), '\.$', ''), 'null')
  || ',"orderDate":' || coalesce('"' || strftime(orderDate, '%d-%m-%Y %I:%M:%S') || '"', 'null')
  || ',"trackings":' || coalesce('[' || array_to_string(list_transform(trackings, lambda t:
        CASE WHEN t IS NULL THEN 'null' ELSE
          '{"orderId":' || coalesce(to_json(struct_extract(t, 'orderId'))::VARCHAR, 'null')
          || ',"time":' || coalesce('"' || strftime(struct_extract(t, 'time'), '%d-%m-%Y %I:%M:%S') || '"', 'null')
          || ',"state":' || coalesce(to_json(struct_extract(t, 'state'))::VARCHAR, 'null') || '}'
        END), ',') || ']', 'null')
  || ',"payments":' || coalesce('[' || array_to_string(list_transform(payments, lambda p:
        CASE WHEN p IS NULL THEN 'null' ELSE
          '{"orderId":' || coalesce(to_json(struct_extract(p, 'orderId'))::VARCHAR, 'null')
          || ',"time":' || coalesce('"' || strftime(struct_extract(p, 'time'), '%d-%m-%Y %I:%M:%S') || '"', 'null')
          || ',"amount":' || coalesce(regexp_replace(regexp_replace(CAST(struct_extract(p, 'amount') AS VARCHAR), '0+$', ''), '\.$', ''), 'null')
          || ',"type":' || coalesce(to_json(struct_extract(p, 'type'))::VARCHAR, 'null') || '}'
        END), ',') || ']', 'null')
  || '}' AS value
FROM d
