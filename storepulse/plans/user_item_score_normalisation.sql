-- Per-user click counts of items normalised three ways: softmax, max scaling, log scaling.
WITH c AS (
  SELECT "user", item, count(*) AS clicks FROM user_actions
  WHERE lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> '' AND item IS NOT NULL
  GROUP BY "user", item
),
m AS (
  SELECT *, max(clicks) OVER (PARTITION BY "user") AS mx, min(clicks) OVER (PARTITION BY "user") AS mn FROM c
),
w AS (SELECT *, sum(exp(clicks - mx)) OVER (PARTITION BY "user") AS se FROM m)
SELECT "user", item, 'softmax' AS method, clicks, exp(clicks - mx) / (se + 1e-16) AS score FROM w
UNION ALL
SELECT "user", item, 'max_scale', clicks, (clicks - mn + 1.0) / (mx - mn + 1.0) FROM w
UNION ALL
SELECT "user", item, 'log_max', clicks, CASE WHEN mx = 1 THEN clicks / 4.0 ELSE ln(clicks + 1.0) / ln(mx + 1.0) END FROM w
