-- Per experiment arm and channel: slots among the first 4 positions of the 2026-11-30 lists
-- (stores viewed that day) supplied by the channel, over 4 x the arm's number of lists.
WITH parsed AS (
  SELECT request, results,
         list_transform(string_split(coalesce(experiments, ''), ','), lambda x: trim(x)) AS ids
  FROM request_log WHERE dt = DATE '2026-11-30' AND json_valid(results) AND json_type(results) = 'OBJECT'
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
),
unpacked AS (
SELECT request, arm, store, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) AS item,
       list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(json_extract_string(e, '$[1]'), ''), ','),
                                                          lambda c: trim(c)), lambda c: c <> ''))) AS channels
FROM entries
),
kept AS (
  SELECT * FROM unpacked
  WHERE store IN (SELECT store FROM user_actions WHERE dt = DATE '2026-11-30' AND lower(trim(event_type)) = 'view')
),
per_arm AS (SELECT arm, count(DISTINCT (request, store)) AS lists FROM kept GROUP BY arm),
heads AS (SELECT arm, unnest(channels) AS channel FROM kept WHERE position < 4)
SELECT h.arm, h.channel, count(*) AS slots, count(*) / (4.0 * max(p.lists)) AS share
FROM heads h JOIN per_arm p ON h.arm = p.arm GROUP BY h.arm, h.channel
