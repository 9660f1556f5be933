-- Channel positions delivered more than once.
SELECT topic, topic_part, record_offset, count(*) AS copies FROM order_wire GROUP BY 1, 2, 3 HAVING count(*) > 1
