-- Product-level events (null item) of 2026-11-30 mapped to the product's most expensive
-- variant in that day's catalog (ties to the lower item).
WITH priced AS (
  SELECT product, item, max(price) AS price FROM shop_catalog
  WHERE dt = DATE '2026-11-30' AND price IS NOT NULL GROUP BY product, item
),
rep AS (
  SELECT product, item FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY price DESC, item) AS rn FROM priced)
  WHERE rn = 1
)
SELECT a.request, a."user", a.store, a.product, a.ts, a.event_type, r.item
FROM user_actions a JOIN rep r ON a.product = r.product
WHERE a.dt = DATE '2026-11-30' AND a.item IS NULL
