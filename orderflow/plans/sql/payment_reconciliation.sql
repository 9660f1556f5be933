-- Payments against amounts of entry-channel rows, by lifecycle outcome.
WITH o AS (
  SELECT CASE
           WHEN trackings IS NULL OR len(trackings) = 0 OR trackings[1] IS NULL THEN 'validate'
           WHEN NOT coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false) THEN 'validate'
           WHEN payments IS NULL OR len(payments) = 0 THEN 'payment'
           ELSE 'completed'
         END AS outcome,
         amount,
         coalesce(list_sum(list_transform(list_filter(payments, lambda p: p IS NOT NULL AND struct_extract(p, 'amount') IS NOT NULL),
                                          lambda p: struct_extract(p, 'amount'))), 0)::DECIMAL(38,18) AS paid
  FROM order_docs WHERE channel = 'orders'
)
SELECT outcome,
       count(*) AS orders,
       count(amount) AS comparable,
       count(*) FILTER (WHERE paid <> amount) AS mismatched,
       count(*) FILTER (WHERE paid < amount) AS underpaid,
       count(*) FILTER (WHERE paid > amount) AS overpaid,
       CAST(coalesce(sum(amount - paid) FILTER (WHERE amount > paid), 0) AS DECIMAL(38,18)) AS shortfall_total,
       CAST(coalesce(sum(paid - amount) FILTER (WHERE paid > amount), 0) AS DECIMAL(38,18)) AS excess_total
FROM o GROUP BY outcome
