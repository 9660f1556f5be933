-- Every distinct timestamp of the documents with its wire text.
WITH t AS (
  SELECT orderDate AS ts FROM order_docs
  UNION ALL SELECT struct_extract(unnest(trackings), 'time') FROM order_docs
  UNION ALL SELECT struct_extract(unnest(payments), 'time') FROM order_docs)
SELECT DISTINCT ts, strftime(ts, '%d-%m-%Y %I:%M:%S') AS text FROM t WHERE ts IS NOT NULL
