-- Mean per-user set precision and recall of the 2026-11-29 recommended items against the
-- distinct items each user clicked on 2026-11-30; users on both sides only.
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
  WHERE dt BETWEEN DATE '2026-10-30' AND DATE '2026-11-29' AND lower(trim(event_type)) = 'click'
    AND "user" IS NOT NULL AND "user" <> ''
),
scored AS (
  SELECT p."user", p.store, i.item,
         list_inner_product(CAST(u.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
  FROM pairs p JOIN uv u ON p."user" = u."user" JOIN iv i ON p.store = i.store
),
knn AS (
SELECT "user", store, item, CAST(rn AS INTEGER) AS rank, score FROM (
  SELECT *, row_number() OVER (PARTITION BY "user", store ORDER BY score DESC, item) AS rn FROM scored)
WHERE rn <= 50
),
means AS (SELECT "user", store, avg(score) AS mean FROM knn GROUP BY "user", store),
ranked AS (
  SELECT "user", store, row_number() OVER (PARTITION BY "user" ORDER BY mean DESC, store) AS store_rank FROM means
),
recs AS (
SELECT k."user", CAST(r.store_rank AS INTEGER) AS store_rank, k.store, k.item, k.rank, k.score
FROM knn k JOIN ranked r ON k."user" = r."user" AND k.store = r.store
WHERE r.store_rank <= 3
),
predicted AS (SELECT DISTINCT "user", item FROM recs),
truth AS (
  SELECT DISTINCT "user", item FROM user_actions
  WHERE dt = DATE '2026-11-30' AND lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> ''
    AND item IS NOT NULL
),
p AS (SELECT "user", count(*) AS n FROM predicted GROUP BY "user"),
t AS (SELECT "user", count(*) AS n FROM truth GROUP BY "user"),
both_sets AS (SELECT pr."user", count(*) AS n FROM predicted pr JOIN truth tr ON pr."user" = tr."user" AND pr.item = tr.item
              GROUP BY pr."user")
SELECT count(*) AS users, avg(coalesce(b.n, 0) / p.n) AS precision, avg(coalesce(b.n, 0) / t.n) AS recall
FROM p JOIN t ON p."user" = t."user" LEFT JOIN both_sets b ON p."user" = b."user"
