-- For each (user, store) clicked during 2026-10-31 .. 2026-11-30, the 50 store items with the
-- largest dot product to the user's newest v1 vector (ties to the lower item); vectors must
-- be 32 long.
WITH uv AS (
  SELECT "user", vector FROM (
    SELECT "user", vector,
           row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, dt DESC, vector DESC NULLS LAST) AS rn
    FROM user_vectors WHERE version = 'v1')
  WHERE rn = 1 AND vector IS NOT NULL AND len(vector) = 32
),
iv AS (
  SELECT store, item, vector FROM item_vectors WHERE version = 'v1' AND vector IS NOT NULL AND len(vector) = 32
),
pairs AS (
  SELECT DISTINCT "user", store FROM user_actions
  WHERE dt BETWEEN DATE '2026-10-31' AND DATE '2026-11-30' AND lower(trim(event_type)) = 'click'
    AND "user" IS NOT NULL AND "user" <> ''
),
scored AS (
  SELECT p."user", p.store, i.item,
         list_inner_product(CAST(u.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
  FROM pairs p JOIN uv u ON p."user" = u."user" JOIN iv i ON p.store = i.store
)
SELECT "user", store, item, CAST(rn AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user", store ORDER BY score DESC, item) AS rn FROM scored)
WHERE rn <= 50
