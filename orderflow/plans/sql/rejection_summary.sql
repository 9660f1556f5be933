-- Rejected entry-channel rows by stage and reason.
WITH r AS (
  SELECT CASE
           WHEN trackings IS NULL OR len(trackings) = 0 OR trackings[1] IS NULL THEN 'validate'
           WHEN NOT coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false) THEN 'validate'
           WHEN payments IS NULL OR len(payments) = 0 THEN 'payment'
         END AS stage,
         CASE
           WHEN trackings IS NULL OR len(trackings) = 0 OR trackings[1] IS NULL THEN 'MISSING_TRACKINGS'
           WHEN NOT coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false) THEN 'NOT_REQUESTED'
           WHEN payments IS NULL THEN 'MISSING_PAYMENTS'
           WHEN len(payments) = 0 THEN 'NO_PAYMENTS'
         END AS reason,
         id, amount
  FROM order_docs WHERE channel = 'orders'
)
SELECT stage, reason, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,18)) AS amount_total,
       count(DISTINCT id) AS distinct_ids
FROM r WHERE stage IS NOT NULL GROUP BY stage, reason
