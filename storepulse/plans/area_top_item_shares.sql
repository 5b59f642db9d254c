-- Per (store, cat2): the five most clicked items with at least two clicks up to 2026-11-30, for
-- stores with a view during 2026-11-20 .. 2026-11-30, with each item's share of the kept clicks.
WITH active AS (
  SELECT DISTINCT store FROM user_actions
  WHERE lower(trim(event_type)) = 'view' AND dt BETWEEN DATE '2026-11-20' AND DATE '2026-11-30'
),
cat AS (SELECT item, min(cat2) AS cat2 FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item),
counts AS (
  SELECT a.store, c.cat2, a.item, count(*) AS clicks
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt <= DATE '2026-11-30' AND lower(trim(a.event_type)) = 'click'
    AND a.store IN (SELECT store FROM active)
  GROUP BY a.store, c.cat2, a.item
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY store, cat2 ORDER BY clicks DESC, item) AS rn
  FROM counts WHERE clicks >= 2
)
SELECT store, cat2, item, clicks, CAST(rn AS INTEGER) AS rank,
       clicks / sum(clicks) OVER (PARTITION BY store, cat2) AS share
FROM kept WHERE rn <= 5
