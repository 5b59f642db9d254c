-- Distinct clicks of 2026-11-30 by identified users on an item or product, in stores with a
-- view during 2026-11-20 .. 2026-11-30.
WITH exposed AS (
  SELECT DISTINCT store FROM user_actions
  WHERE lower(trim(event_type)) = 'view' AND dt BETWEEN DATE '2026-11-20' AND DATE '2026-11-30'
)
SELECT DISTINCT request, "user", store, item, product, 1 AS label
FROM user_actions
WHERE dt = DATE '2026-11-30' AND lower(trim(event_type)) = 'click'
  AND "user" IS NOT NULL AND "user" <> '' AND (item IS NOT NULL OR product IS NOT NULL)
  AND store IN (SELECT store FROM exposed)
