-- Distinct records more than an hour behind the latest earlier offset of their partition.
WITH d AS (SELECT DISTINCT topic, topic_part, record_offset, record_ts FROM order_wire),
p AS (SELECT *, max(record_ts) OVER (PARTITION BY topic, topic_part ORDER BY record_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, topic_part, record_offset, record_ts, epoch_us(prior_max) - epoch_us(record_ts) AS lateness_us
FROM p WHERE epoch_us(prior_max) - epoch_us(record_ts) > 3600000000
