-- The hundred largest distinct (id, amount) pairs of delivered orders.
WITH c AS (SELECT DISTINCT id, amount FROM order_docs
           WHERE channel = 'completed' AND id IS NOT NULL AND amount IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, id ASC) AS INTEGER) AS rank, id, amount
FROM c ORDER BY amount DESC, id ASC LIMIT 100
