-- (order_id, pay_seq) with two or more distinct lines.
WITH v AS (SELECT order_id, pay_seq, count(*) AS n FROM order_payments WHERE pay_seq IS NOT NULL
           GROUP BY order_id, pay_seq, paid_at, amount, pay_type)
SELECT order_id, pay_seq, count(*) AS versions, sum(n)::BIGINT AS rows FROM v GROUP BY 1, 2 HAVING count(*) >= 2
