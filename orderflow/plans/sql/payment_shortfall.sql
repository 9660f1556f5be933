-- Documents whose payments do not add up exactly to the amount.
WITH d AS (
  SELECT channel, key, id, amount,
         coalesce(list_sum(list_transform(list_filter(payments, lambda p: p IS NOT NULL AND struct_extract(p, 'amount') IS NOT NULL),
                                          lambda p: struct_extract(p, 'amount'))), 0)::DECIMAL(38,18) AS paid
  FROM order_docs WHERE amount IS NOT NULL AND payments IS NOT NULL AND len(payments) > 0)
SELECT channel, key, id, amount, paid, CAST(amount - paid AS DECIMAL(38,18)) AS gap FROM d WHERE paid <> amount
