WITH clicks AS (SELECT DISTINCT * FROM ad_log WHERE act = 2),
orders AS (SELECT row_number() OVER () AS n, request, store, ts, total + coalesce(fee, 0) AS value FROM ad_orders),
credited AS (
  SELECT o.n, o.store, o.value, c.slot
  FROM orders o LEFT JOIN clicks c ON c.request = o.request AND c.store = o.store AND c.ts <= o.ts
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY c.ts DESC, c.slot) = 1
), rows AS (
  SELECT store, slot, 1 AS clicks, charge AS spend, 0 AS orders, 0.0 AS revenue FROM clicks
  UNION ALL SELECT store, slot, 0, 0, 1, value FROM credited
)
SELECT store, slot, sum(clicks)::BIGINT, coalesce(sum(spend), 0)::DOUBLE AS spend, sum(orders)::BIGINT, sum(revenue)::DOUBLE,
       CASE WHEN coalesce(sum(spend), 0) <> 0 THEN sum(revenue) / sum(spend) END
FROM rows GROUP BY store, slot
