-- Every typed order as keyed wire JSON: fields in declaration order, nulls
-- written, wire dates (12-hour clock, no marker), amounts without trailing zeros.
WITH d AS (SELECT * FROM order_docs)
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
