-- Per retrieval channel: requests of 2026-11-30 to which it supplied a viewed or clicked item,
-- their views and clicks (credited once per channel), and clicks / views.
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
),
unpacked AS (
SELECT request, arm, store, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) AS item,
       list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(json_extract_string(e, '$[1]'), ''), ','),
                                                          lambda c: trim(c)), lambda c: c <> ''))) AS channels
FROM entries
),
traffic AS (
  SELECT request, sum(CASE WHEN lower(trim(event_type)) = 'view' THEN 1 ELSE 0 END) AS views,
         sum(CASE WHEN lower(trim(event_type)) = 'click' THEN 1 ELSE 0 END) AS clicks
  FROM user_actions WHERE dt = DATE '2026-11-30' GROUP BY request
),
touched AS (
  SELECT DISTINCT request, item FROM user_actions
  WHERE dt = DATE '2026-11-30' AND lower(trim(event_type)) IN ('view', 'click') AND item IS NOT NULL
),
supplied AS (
  SELECT DISTINCT request, channel FROM (
    SELECT u.request, unnest(u.channels) AS channel FROM unpacked u JOIN touched t ON u.request = t.request AND u.item = t.item)
)
SELECT s.channel, count(*) AS requests, sum(t.views)::BIGINT AS views, sum(t.clicks)::BIGINT AS clicks,
       CASE WHEN sum(t.views) > 0 THEN sum(t.clicks) / sum(t.views) END AS ctr
FROM supplied s JOIN traffic t ON s.request = t.request GROUP BY s.channel
