-- Records per channel and UTC hour of record time.
SELECT topic, date_trunc('hour', record_ts) AS hour, count(*) AS records,
       count(DISTINCT (topic_part, record_offset)) AS unique_records, count(DISTINCT key) AS keys
FROM order_wire GROUP BY 1, 2
