-- Distinct headers per UTC order day with amount and paid totals.
WITH h AS (SELECT DISTINCT * FROM order_headers),
p AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT CAST(h.order_date AS DATE) AS day, count(*) AS orders,
       CAST(sum(h.amount) AS DECIMAL(38,18)) AS amount_total,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,18)) AS paid_total
FROM h LEFT JOIN p USING (order_id) GROUP BY 1
