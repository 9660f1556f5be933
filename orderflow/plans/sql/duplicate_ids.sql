-- (channel, id) held by several rows: rows and distinct versions.
WITH v AS (SELECT channel, id, count(*) AS n FROM order_docs WHERE id IS NOT NULL
           GROUP BY channel, key, id, amount, orderDate, trackings, payments)
SELECT channel, id, sum(n)::BIGINT AS rows, count(*) AS versions FROM v GROUP BY 1, 2 HAVING sum(n) > 1
