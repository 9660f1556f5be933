-- Each chargeback with its order's latest history entry up to the report.
WITH entries AS (
  SELECT DISTINCT id, i AS position, struct_extract(trackings[i], 'time') AS time, struct_extract(trackings[i], 'state') AS state
  FROM order_docs, unnest(generate_series(1, len(trackings))) AS g(i)),
reports AS (SELECT row_number() OVER () AS n, * FROM order_chargebacks),
found AS (
  SELECT r.*, e.state, e.time, bool_or(e.state = 'SHIPMENT_DISPATCHED') OVER (PARTITION BY n) AS dispatched,
         row_number() OVER (PARTITION BY n ORDER BY e.time DESC NULLS LAST, e.position DESC, e.state DESC NULLS LAST) AS rank
  FROM reports r LEFT JOIN entries e ON e.id = r.order_id AND e.time <= r.reported_at)
SELECT order_id, reported_at, reason, state, time AS since, coalesce(dispatched, false) AS dispatched
FROM found WHERE rank = 1
