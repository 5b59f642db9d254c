-- Top four cat2 per (area type, weekend, meal period) of clicks up to 2026-11-30, counting
-- distinct (area type, ts, cat2) triples.
WITH cat AS (SELECT item, min(cat2) AS cat2 FROM shop_catalog WHERE dt = DATE '2026-11-30' GROUP BY item),
hits AS (
  SELECT DISTINCT s.area_type, a.ts, c.cat2
  FROM user_actions a JOIN cat c ON a.item = c.item JOIN store_profile s ON a.store = s.store
  WHERE a.dt <= DATE '2026-11-30' AND lower(trim(a.event_type)) = 'click'
),
ctx AS (
  SELECT area_type, dayofweek(ts) IN (0, 6) AS weekend,
         CASE WHEN hour(ts) BETWEEN 5 AND 9 THEN 1 WHEN hour(ts) BETWEEN 10 AND 13 THEN 2
              WHEN hour(ts) BETWEEN 14 AND 16 THEN 3 WHEN hour(ts) BETWEEN 17 AND 21 THEN 4 ELSE 5 END AS meal,
         cat2
  FROM hits
),
counts AS (SELECT area_type, weekend, meal, cat2, count(*) AS hits FROM ctx GROUP BY ALL)
SELECT area_type, weekend, meal, cat2, hits, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY area_type, weekend, meal ORDER BY hits DESC, cat2) AS rn FROM counts)
WHERE rn <= 4
