-- Rows whose first history entry is REQUESTED, unchanged.
SELECT * FROM order_docs
WHERE trackings IS NOT NULL AND len(trackings) > 0 AND trackings[1] IS NOT NULL
  AND coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false)
