-- Dot product, norms, cosine and L2 distance (in double) between each clicking user's newest
-- v1 vector and the clicked item's v1 vector; pairs with unequal lengths are left out.
WITH pairs AS (
  SELECT DISTINCT "user", item FROM user_actions
  WHERE lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> '' AND item IS NOT NULL
),
uv AS (
  SELECT "user", vector FROM (
    SELECT "user", vector,
           row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, dt DESC, vector DESC NULLS LAST) AS rn
    FROM user_vectors WHERE version = 'v1')
  WHERE rn = 1
),
iv AS (SELECT item, vector FROM item_vectors WHERE version = 'v1'),
j AS (
  SELECT p."user", p.item, CAST(u.vector AS DOUBLE[]) AS lv, CAST(i.vector AS DOUBLE[]) AS rv
  FROM pairs p JOIN uv u ON p."user" = u."user" JOIN iv i ON p.item = i.item
  WHERE u.vector IS NOT NULL AND i.vector IS NOT NULL AND len(u.vector) = len(i.vector)
)
SELECT "user", item, list_inner_product(lv, rv) AS dot, sqrt(list_inner_product(lv, lv)) AS norm_user,
       sqrt(list_inner_product(rv, rv)) AS norm_item,
       CASE WHEN list_inner_product(lv, lv) = 0 OR list_inner_product(rv, rv) = 0 THEN NULL
            ELSE list_inner_product(lv, rv) / (sqrt(list_inner_product(lv, lv)) * sqrt(list_inner_product(rv, rv))) END
         AS cosine,
       sqrt(list_sum(list_transform(list_zip(lv, rv), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS l2
FROM j
