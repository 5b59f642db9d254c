-- One row per returned item of each request's JSON retrieval result (store -> [[item, "ch,ch"]]),
-- with its 0-based position, sorted distinct channel names and the experiment arm
-- (treatment: 1001 present, else control: 1000 present, else other).
WITH parsed AS (
  SELECT request, results,
         list_transform(string_split(coalesce(experiments, ''), ','), lambda x: trim(x)) AS ids
  FROM request_log WHERE json_valid(results) AND json_type(results) = 'OBJECT'
),
armed AS (
  SELECT request, results,
         CASE WHEN list_contains(ids, '1001') THEN 'treatment' WHEN list_contains(ids, '1000') THEN 'control'
              ELSE 'other' END AS arm
  FROM parsed
),
stores AS (SELECT request, arm, results, unnest(json_keys(results)) AS k FROM armed),
lists AS (
  SELECT request, arm, TRY_CAST(k AS BIGINT) AS store, json_extract(results, '/' || k) AS lst FROM stores
),
entries AS (
  SELECT request, arm, store, unnest(from_json(lst, '["JSON"]')) AS e, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS position
  FROM lists WHERE json_type(lst) = 'ARRAY'
)
SELECT request, arm, store, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) AS item,
       list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(json_extract_string(e, '$[1]'), ''), ','),
                                                          lambda c: trim(c)), lambda c: c <> ''))) AS channels
FROM entries
