WITH uv AS (
  SELECT "user", vector::DOUBLE[] AS vector, sqrt(list_inner_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM (
    SELECT "user", vector, row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, dt DESC, vector DESC NULLS LAST) AS rn
    FROM user_vectors WHERE version = 'v1')
  WHERE rn = 1 AND vector IS NOT NULL AND len(vector) = 32 AND norm > 0
), buyers AS (
  SELECT DISTINCT store, "user" FROM user_actions WHERE lower(trim(event_type)) = 'order' AND "user" <> ''
), parts AS (
  SELECT b.store, i, avg(u.vector[i] / u.norm) AS x, count(*) AS buyers
  FROM buyers b JOIN uv u USING ("user"), range(1, 33) t(i) GROUP BY b.store, i
), profiles AS (
  SELECT store, list(x ORDER BY i) AS vector, any_value(buyers) AS buyers FROM parts GROUP BY store HAVING max(abs(x)) > 0
), scored AS (
  SELECT p.store, u."user", p.buyers, round(list_cosine_similarity(p.vector, u.vector), 6) AS score
  FROM profiles p CROSS JOIN uv u ANTI JOIN buyers b ON b.store = p.store AND b."user" = u."user"
)
SELECT store, row_number() OVER (PARTITION BY store ORDER BY score DESC, "user")::INT AS rank, "user", score, buyers
FROM scored QUALIFY rank <= 100
