-- Rows per (channel, number of payment elements); null for a null list.
SELECT channel, CAST(len(payments) AS INTEGER) AS n_payments, count(*) AS orders FROM order_docs GROUP BY 1, 2
