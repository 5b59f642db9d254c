-- The served store ids of each feature-log row's JSON context: each entry's integer 'poiId',
-- 0 when missing or not an integer; [] when 'served' is null, missing or malformed.
WITH ctx AS (
  SELECT request, store, seq, logged_at,
         CASE WHEN json_valid(context) AND json_type(context) = 'OBJECT'
                   AND json_type(json_extract(context, '$.served')) = 'ARRAY'
              THEN from_json(json_extract(context, '$.served'), '["JSON"]') END AS served
  FROM feature_log
)
SELECT request, store, seq, logged_at,
       coalesce(list_transform(served, lambda e: coalesce(
         CASE WHEN json_type(e) = 'OBJECT' AND regexp_full_match(json_extract_string(e, '$.poiId'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.poiId') AS BIGINT) END, 0)), []::BIGINT[]) AS served
FROM ctx
