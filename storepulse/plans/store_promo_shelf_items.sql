-- Per store, promotion-shelf click counts of 2026-11-23 .. 2026-11-30 on that day's catalog
-- items: top 20 by competition rank, at most 2 per cat2, scored against the cat2's best item.
WITH cat AS (SELECT item, min(cat2) AS cat2 FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item),
counts AS (
  SELECT a.store, c.cat2, a.item, count(*) AS clicks
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt BETWEEN DATE '2026-11-23' AND DATE '2026-11-30' AND lower(trim(a.event_type)) = 'click'
    AND starts_with(a.attributes['shelf'], 'promo_')
  GROUP BY a.store, c.cat2, a.item
),
top_store AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY store ORDER BY clicks DESC) AS r FROM counts) WHERE r <= 20
),
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store, cat2 ORDER BY clicks DESC, item) AS rn
                 FROM top_store) WHERE rn <= 2
)
SELECT store, cat2, item, clicks, round(clicks / max(clicks) OVER (PARTITION BY store, cat2), 2) AS score
FROM capped
