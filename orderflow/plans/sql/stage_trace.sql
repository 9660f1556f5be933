-- One trace row per (entry-channel row, stage passing it on).
WITH d AS (
  SELECT id, trackings,
         CASE
           WHEN trackings IS NULL OR len(trackings) = 0 OR trackings[1] IS NULL THEN 0
           WHEN NOT coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false) THEN 0
           WHEN payments IS NULL OR len(payments) = 0 THEN 2
           ELSE 6
         END AS passed
  FROM order_docs WHERE channel = 'orders'
),
s(k, label, state) AS (VALUES
  (1, 'orderValidate', 'VALIDATED'), (2, 'orderFraud', 'LOW_FRAUD'),
  (3, 'orderPayment', 'APPROVED'), (4, 'orderPrepare', 'SHIPMENT_PREPARED'),
  (5, 'orderTransport', 'SHIPMENT_DISPATCHED'), (6, 'orderDelivery', 'SHIPMENT_DELIVERED'))
SELECT s.label, d.id AS key, d.id, CAST(len(d.trackings) + s.k AS INTEGER) AS entries, s.state
FROM d JOIN s ON s.k <= d.passed
