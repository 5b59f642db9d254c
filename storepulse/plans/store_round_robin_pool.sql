-- Per store, a 10-item pool: each cat2's best item by 30-day event count, then each second
-- best, and so on (within a round: higher score, then lower cat2).
WITH cat AS (
  SELECT item, min(store) AS store, min(cat2) AS cat2 FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item
),
priced AS (
  SELECT product, item, max(price) AS price FROM shop_catalog
  WHERE dt = DATE '2026-11-30' AND price IS NOT NULL GROUP BY product, item
),
rep AS (
  SELECT product, item FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY price DESC, item) AS rn FROM priced) WHERE rn = 1
),
ev AS (
  SELECT coalesce(a.item, r.item) AS item
  FROM user_actions a LEFT JOIN rep r ON a.item IS NULL AND a.product = r.product
  WHERE a.dt BETWEEN DATE '2026-10-31' AND DATE '2026-11-30'
),
scores AS (
  SELECT c.store, c.cat2, e.item, count(*) AS score FROM ev e JOIN cat c ON e.item = c.item GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, cat2 ORDER BY score DESC, item) AS crank FROM scores
)
SELECT store, item, cat2, score, CAST(pos AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY crank, score DESC, cat2) AS pos FROM ranked)
WHERE pos <= 10
