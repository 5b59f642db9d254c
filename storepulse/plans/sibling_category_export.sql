-- For each cat3 of the 2026-11-30 catalog, the other cat3 under the same cat2, key 'sib_' || cat3.
WITH pairs AS (
  SELECT DISTINCT cat2, cat3 FROM shop_catalog
  WHERE dt = DATE '2026-11-30' AND cat2 IS NOT NULL AND cat3 IS NOT NULL
)
SELECT 'sib_' || a.cat3 AS key, a.cat3, b.cat3 AS sibling, 1.0 AS weight
FROM pairs a JOIN pairs b ON a.cat2 = b.cat2 AND a.cat3 <> b.cat3
