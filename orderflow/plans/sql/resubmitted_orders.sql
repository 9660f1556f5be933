-- Rows whose history holds REQUESTED at two or more positions.
SELECT channel, key, id,
       CAST(len(list_filter(trackings, lambda t: t IS NOT NULL AND struct_extract(t, 'state') = 'REQUESTED')) AS INTEGER) AS requests,
       CAST(len(trackings) AS INTEGER) AS entries,
       struct_extract(trackings[len(trackings)], 'state') AS last_state
FROM order_docs
WHERE len(list_filter(trackings, lambda t: t IS NOT NULL AND struct_extract(t, 'state') = 'REQUESTED')) >= 2
