-- Rows entering and leaving each stage for one run of the entry channel.
-- passed = number of stages a row gets through (0, 2 or 6).
WITH d AS (
  SELECT CASE
           WHEN trackings IS NULL OR len(trackings) = 0 OR trackings[1] IS NULL THEN 0
           WHEN NOT coalesce(struct_extract(trackings[1], 'state') = 'REQUESTED', false) THEN 0
           WHEN payments IS NULL OR len(payments) = 0 THEN 2
           ELSE 6
         END AS passed
  FROM order_docs WHERE channel = 'orders'
),
s(seq, stage) AS (VALUES (1, 'validate'), (2, 'fraud'), (3, 'payment'), (4, 'prepare'), (5, 'dispatch'), (6, 'deliver'))
SELECT CAST(s.seq AS INTEGER) AS seq, s.stage,
       count(*) FILTER (WHERE d.passed >= s.seq - 1) AS entered,
       count(*) FILTER (WHERE d.passed >= s.seq) AS passed,
       count(*) FILTER (WHERE d.passed = s.seq - 1 OR (d.passed >= s.seq - 1 AND d.passed < s.seq)) AS rejected
FROM s, d
GROUP BY s.seq, s.stage
