-- Per user, distinct item tags of actions up to 2026-11-30, most recently seen first, with counts.
WITH cat AS (SELECT item, min(tag) AS tag FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item),
seen AS (
  SELECT a."user", c.tag, max(a.ts) AS last, count(*) AS freq
  FROM user_actions a JOIN cat c ON a.item = c.item
  WHERE a.dt <= DATE '2026-11-30' AND a."user" IS NOT NULL AND a."user" <> '' AND c.tag IS NOT NULL
  GROUP BY a."user", c.tag
)
SELECT "user", list(tag ORDER BY last DESC, tag) AS tags, list(freq ORDER BY last DESC, tag) AS freqs
FROM seen GROUP BY "user"
