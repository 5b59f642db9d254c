-- Views, clicks, click charge and CTR per (dt, store, slot); exact repeats count once and
-- other act codes are not counted.
SELECT dt, store, slot,
       sum(CASE WHEN act = 3 THEN 1 ELSE 0 END)::BIGINT AS views,
       sum(CASE WHEN act = 2 THEN 1 ELSE 0 END)::BIGINT AS clicks,
       sum(CASE WHEN act = 2 THEN charge ELSE 0.0 END) AS charge,
       CASE WHEN sum(CASE WHEN act = 3 THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN act = 2 THEN 1 ELSE 0 END) / sum(CASE WHEN act = 3 THEN 1 ELSE 0 END) END AS ctr
FROM (SELECT DISTINCT * FROM ad_log) WHERE act IN (2, 3)
GROUP BY dt, store, slot
