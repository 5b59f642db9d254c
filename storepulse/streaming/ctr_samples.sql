WITH views AS (
  SELECT request, store, slot, min(ts) AS viewed_at, min(pctr) AS pctr FROM ad_log WHERE act = 3 GROUP BY ALL
)
SELECT v.request, v.store, v.slot, v.viewed_at, v.pctr, min(c.ts) AS clicked_at, (min(c.ts) IS NOT NULL)::INT AS label
FROM views v LEFT JOIN ad_log c ON c.act = 2 AND c.request = v.request AND c.store = v.store AND c.slot = v.slot
  AND c.ts BETWEEN v.viewed_at AND v.viewed_at + INTERVAL 60 SECOND
GROUP BY ALL
