-- Each channel position once (copies at a position are identical).
SELECT DISTINCT topic, topic_part, record_offset, record_ts, key, value FROM order_wire
