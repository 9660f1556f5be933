-- Orders linked by payments naming another order, grouped into connected
-- components: component = smallest id reachable, size = ids in it.
WITH RECURSIVE edges AS (
  SELECT DISTINCT least(d.id, struct_extract(p, 'orderId')) AS a, greatest(d.id, struct_extract(p, 'orderId')) AS b
  FROM order_docs d, unnest(d.payments) AS u(p)
  WHERE d.id IS NOT NULL AND p IS NOT NULL AND struct_extract(p, 'orderId') IS NOT NULL
    AND struct_extract(p, 'orderId') <> d.id),
links AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
reach(id, other) AS (
  SELECT src, src FROM links
  UNION
  SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.other),
comp AS (SELECT id, min(other) AS component FROM reach GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
