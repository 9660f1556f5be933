-- Every record of the orders channel as delivered.
SELECT topic_part, record_offset, record_ts, key, value FROM order_wire WHERE topic = 'orders'
