-- For each exposed id of a feature-log row's context, the 0-based index of its last occurrence
-- in the served ids; -1 when not a decimal integer, absent, or when served is null.
WITH ctx AS (
  SELECT request, store, seq, logged_at,
         CASE WHEN json_valid(context) AND json_type(context) = 'OBJECT'
                   AND json_type(json_extract(context, '$.served')) = 'ARRAY'
              THEN list_transform(from_json(json_extract(context, '$.served'), '["JSON"]'), lambda e: coalesce(
                     CASE WHEN json_type(e) = 'OBJECT' AND regexp_full_match(json_extract_string(e, '$.poiId'), '-?[0-9]+')
                          THEN TRY_CAST(json_extract_string(e, '$.poiId') AS BIGINT) END, 0)) END AS served,
         CASE WHEN json_valid(context) AND json_type(context) = 'OBJECT'
                   AND json_type(json_extract(context, '$.exposed')) = 'ARRAY'
              THEN from_json(json_extract(context, '$.exposed'), '["VARCHAR"]') END AS exposed
  FROM feature_log
)
SELECT request, store, seq, logged_at,
       coalesce(list_transform(exposed, lambda x: CAST(CASE
         WHEN served IS NULL OR x IS NULL OR NOT regexp_full_match(x, '-?[0-9]+') THEN -1
         ELSE coalesce(len(served) - list_position(list_reverse(served), TRY_CAST(x AS BIGINT)), -1) END AS INTEGER)),
         []::INTEGER[]) AS positions
FROM ctx
