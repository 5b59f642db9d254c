-- Hit rate, precision, recall and NDCG at 5, 10, 15 and 20 of the 2026-11-29 recommendations
-- (ranked by store rank, then item rank) against the distinct items each user clicked on
-- 2026-11-30; users on both sides only. NDCG's ideal moves the retrieved hits to the top.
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
positions AS (SELECT "user", item, row_number() OVER (PARTITION BY "user" ORDER BY store_rank, rank) AS pos FROM recs),
truth AS (
  SELECT DISTINCT "user", item FROM user_actions
  WHERE dt = DATE '2026-11-30' AND lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> ''
    AND item IS NOT NULL
),
relevant AS (SELECT "user", count(*) AS relevant FROM truth GROUP BY "user"),
at_k AS (SELECT "user", item, pos, unnest([5, 10, 15, 20]) AS k FROM positions),
cut AS (
  SELECT k, r."user", r.item, r.pos, (t.item IS NOT NULL)::INTEGER AS gain
  FROM at_k r LEFT JOIN truth t ON r."user" = t."user" AND r.item = t.item
  WHERE r.pos <= k
),
per_user AS (
  SELECT k, c."user", max(gain) AS hit, count(DISTINCT item) AS returned,
         count(DISTINCT CASE WHEN gain = 1 THEN item END) AS hits,
         sum(gain / log2(pos + 1)) AS dcg, sum(gain) AS n_hit_pos, max(rel.relevant) AS relevant
  FROM cut c JOIN relevant rel ON c."user" = rel."user"
  GROUP BY k, c."user"
),
with_ndcg AS (
  SELECT *, CASE WHEN n_hit_pos > 0
                 THEN dcg / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, CAST(n_hit_pos AS BIGINT) + 1) AS r(i)) ELSE 0.0 END AS ndcg
  FROM per_user
)
SELECT CAST(k AS INTEGER) AS k, count(*) AS users, avg(hit) AS hit_rate, sum(hits) / sum(returned) AS precision,
       sum(hits) / sum(relevant) AS recall, avg(ndcg) AS ndcg
FROM with_ndcg GROUP BY k
