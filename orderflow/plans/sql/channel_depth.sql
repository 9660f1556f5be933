-- Records, distinct positions and keys per channel.
SELECT topic, count(*) AS records, count(DISTINCT (topic_part, record_offset)) AS unique_records,
       count(DISTINCT key) AS keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM order_wire GROUP BY topic
