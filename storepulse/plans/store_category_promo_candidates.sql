-- Promo candidates per (store, category) for 2026-11-30, k = 2: promotion-shelf clicks of the
-- last 7 days (weight count x 1e9) outrank the cheapest-item and 60-day popular lists.
WITH cat AS (
  SELECT item, min(store) AS store, min(cat2) AS cat2, min(cat3) AS cat3, min(price) AS price
  FROM shop_catalog WHERE dt = DATE '2026-11-30' AND price IS NOT NULL GROUP BY item
),
cheap_src AS (
  SELECT store, cat2 AS category, item, price FROM cat
  UNION ALL SELECT store, cat3, item, price FROM cat WHERE cat3 IS NOT NULL
),
cheap AS (
  SELECT store, category, item, 1.0 AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY price, item) AS rn FROM cheap_src)
  WHERE rn <= 2
),
pop_sum AS (
  SELECT a.store, c.cat2 AS category, a.item,
         sum(CASE lower(trim(a.event_type)) WHEN 'click' THEN 1.0 WHEN 'cart' THEN 1.0 WHEN 'order' THEN 10.0
             ELSE 0.0 END) AS weight
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt BETWEEN DATE '2026-10-01' AND DATE '2026-11-30'
  GROUP BY a.store, c.cat2, a.item
),
popular AS (
  SELECT store, category, item, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY weight DESC, item) AS rn
    FROM pop_sum WHERE weight > 1)
  WHERE rn <= 2
),
promo_count AS (
  SELECT a.store, c.cat2 AS category, a.item, count(*) AS n
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt BETWEEN DATE '2026-11-23' AND DATE '2026-11-30' AND lower(trim(a.event_type)) = 'click'
    AND starts_with(a.attributes['shelf'], 'promo_')
  GROUP BY a.store, c.cat2, a.item
),
promo AS (
  SELECT store, category, item, n * 1000000000.0 AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY n DESC, item) AS rn FROM promo_count)
  WHERE rn <= 2
),
blend AS (
  SELECT store, category, item, max(weight) AS weight
  FROM (SELECT * FROM cheap UNION ALL SELECT * FROM popular UNION ALL SELECT * FROM promo)
  GROUP BY store, category, item
)
SELECT store, category, item, CAST(rn AS INTEGER) AS rank, CASE rn WHEN 1 THEN 1.0 ELSE 0.1 END AS score
FROM (SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY weight DESC, item) AS rn FROM blend)
WHERE rn <= 2
