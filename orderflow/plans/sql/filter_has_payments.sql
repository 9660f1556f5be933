-- Rows with at least one payment element, unchanged.
SELECT * FROM order_docs WHERE payments IS NOT NULL AND len(payments) > 0
