-- Base candidates packed per 'store_category' key: a map item -> score and an ordered list of
-- 'item:score' strings with four decimals.
WITH cat AS (
  SELECT item, min(store) AS store, min(cat2) AS cat2, min(cat3) AS cat3, min(price) AS price
  FROM shop_catalog WHERE dt = DATE '2026-11-30' AND price IS NOT NULL
  GROUP BY item
),
cheap_src AS (
  SELECT store, cat2 AS category, item, price FROM cat
  UNION ALL
  SELECT store, cat3 AS category, item, price FROM cat WHERE cat3 IS NOT NULL
),
cheap AS (
  SELECT store, category, item, CAST(1.0 AS DOUBLE) AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY price, item) AS rn FROM cheap_src
  ) WHERE rn <= 2
),
pop_sum AS (
  SELECT a.store, c.cat2 AS category, a.item,
         sum(CASE lower(trim(a.event_type)) WHEN 'click' THEN 1.0 WHEN 'cart' THEN 1.0
                                            WHEN 'order' THEN 10.0 ELSE 0.0 END) AS weight
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt BETWEEN DATE '2026-11-30' - 60 AND DATE '2026-11-30'
  GROUP BY a.store, c.cat2, a.item
),
popular AS (
  SELECT store, category, item, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY weight DESC, item) AS rn
    FROM pop_sum WHERE weight > 1
  ) WHERE rn <= 2
),
blend AS (
  SELECT store, category, item, max(weight) AS weight FROM (
    SELECT * FROM cheap UNION ALL SELECT * FROM popular
  ) GROUP BY store, category, item
),
base AS (
SELECT store, category, item, CAST(rn AS INTEGER) AS rank, CAST(CASE WHEN rn = 1 THEN 1.0 ELSE 0.1 END AS DOUBLE) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY store, category ORDER BY weight DESC, item) AS rn FROM blend)
WHERE rn <= 2
)
SELECT store || '_' || category AS key, map_from_entries(list(struct_pack(k := item, v := score) ORDER BY rank)) AS as_map,
       list(item || ':' || printf('%.4f', score) ORDER BY rank) AS as_list
FROM base GROUP BY store, category
