-- Payments of delivered orders by type.
WITH d AS (SELECT row_number() OVER () AS rid, payments FROM order_docs WHERE channel = 'completed'),
e AS (SELECT rid, payments[i] AS p FROM d, unnest(generate_series(1, len(payments))) AS g(i))
SELECT struct_extract(p, 'type') AS type, count(*) AS payments,
       CAST(sum(struct_extract(p, 'amount')) AS DECIMAL(38,18)) AS amount_total,
       count(DISTINCT rid) AS orders
FROM e WHERE p IS NOT NULL GROUP BY 1
