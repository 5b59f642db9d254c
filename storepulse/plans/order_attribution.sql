WITH events AS (
  SELECT DISTINCT lower(trim(event_type)) AS kind, event_type, "user", store, ts, page, attributes['shelf'] AS shelf,
         request, item, product, dt, list_sort(map_entries(attributes)) AS attributes
  FROM user_actions
  WHERE lower(trim(event_type)) IN ('order', 'click') AND "user" <> ''
), clicks AS (SELECT * FROM events WHERE kind = 'click'),
orders AS (SELECT row_number() OVER () AS n, "user", store, ts FROM events WHERE kind = 'order'),
credited AS (
  SELECT o.n, c.page, c.shelf, c.ts IS NOT NULL AS known
  FROM orders o LEFT JOIN clicks c ON c."user" = o."user" AND c.store = o.store AND c.ts BETWEEN o.ts - INTERVAL 7 DAY AND o.ts
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY c.ts DESC, c.page, c.shelf NULLS FIRST) = 1
), per_shelf AS (SELECT page, shelf, count(*) AS clicks FROM clicks GROUP BY ALL),
led AS (SELECT page, shelf, count(*) AS orders FROM credited WHERE known GROUP BY ALL)
SELECT p.page, p.shelf, p.clicks, coalesce(l.orders, 0) AS orders, coalesce(l.orders, 0) / p.clicks AS rate
FROM per_shelf p LEFT JOIN led l ON p.page IS NOT DISTINCT FROM l.page AND p.shelf IS NOT DISTINCT FROM l.shelf
UNION ALL
SELECT NULL, NULL, 0, count(*), NULL FROM credited WHERE NOT known HAVING count(*) > 0
