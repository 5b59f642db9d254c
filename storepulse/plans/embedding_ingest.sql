-- One day's (2026-11-28) v1 user and item embeddings as (entity, key, value) rows; null or
-- non-32-long vectors are rejected, a user keeps the newest row (ties: larger vector).
WITH u AS (
  SELECT "user", vector FROM (
    SELECT "user", vector, row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, vector DESC) AS rn
    FROM user_vectors
    WHERE dt = DATE '2026-11-28' AND version = 'v1' AND vector IS NOT NULL AND len(vector) = 32)
  WHERE rn = 1
)
SELECT 'user' AS entity, "user" AS key, vector AS value, DATE '2026-11-28' AS dt, 'v1' AS version FROM u
UNION ALL
SELECT DISTINCT 'item', CAST(item AS VARCHAR), vector, DATE '2026-11-28', 'v1'
FROM item_vectors WHERE version = 'v1' AND vector IS NOT NULL AND len(vector) = 32
