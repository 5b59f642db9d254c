-- Each user's 100 newest distinct clicks (user, ts, item) up to 2026-11-30 on items of that day's
-- catalog, newest first (ties to the lower item), with aligned category and tag arrays.
WITH cat AS (
  SELECT item, min(cat1) AS cat1, min(cat2) AS cat2, min(cat3) AS cat3, min(tag) AS tag
  FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item
),
acts AS (
  SELECT DISTINCT "user", ts, item FROM user_actions
  WHERE dt <= DATE '2026-11-30' AND lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> ''
    AND item IS NOT NULL
),
ranked AS (
  SELECT a."user", a.ts, a.item, c.cat1, c.cat2, c.cat3, c.tag,
         row_number() OVER (PARTITION BY a."user" ORDER BY a.ts DESC, a.item) AS rn
  FROM acts a JOIN cat c ON a.item = c.item
)
SELECT "user", list(item ORDER BY rn) AS items, list(epoch_us(ts) // 1000 ORDER BY rn) AS ts_ms,
       list(coalesce(cat1, 0) ORDER BY rn) AS cat1, list(coalesce(cat2, 0) ORDER BY rn) AS cat2,
       list(coalesce(cat3, 0) ORDER BY rn) AS cat3, list(coalesce(tag, 0) ORDER BY rn) AS tag
FROM ranked WHERE rn <= 100 GROUP BY "user"
