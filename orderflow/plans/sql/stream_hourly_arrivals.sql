-- Records per channel and UTC hour of record time (a delay above every lateness counts all rows).
SELECT topic, date_trunc('hour', record_ts) AS hour, count(*) AS records FROM order_wire GROUP BY 1, 2
