-- Per store: members, element-wise sum and mean of its version-v1 item vectors of length 32.
WITH v AS (
  SELECT store, item, vector FROM item_vectors WHERE version = 'v1' AND vector IS NOT NULL AND len(vector) = 32
),
dims AS (
  SELECT store, d, sum(CAST(vector[d] AS DOUBLE)) AS s
  FROM v, range(1, 33) AS r(d) GROUP BY store, d
),
members AS (SELECT store, count(*) AS members FROM v GROUP BY store)
SELECT m.store, m.members, list(s ORDER BY d) AS vector_sum, list(s / m.members ORDER BY d) AS vector_mean
FROM dims JOIN members m USING (store) GROUP BY m.store, m.members
