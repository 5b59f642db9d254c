WITH log AS (SELECT DISTINCT * FROM ad_log),
samples AS (SELECT request, "user", store, min(dt) AS dt, max(CASE WHEN act = 2 THEN 1 ELSE 0 END) AS label
            FROM log WHERE act IN (2, 3) AND "user" IS NOT NULL GROUP BY ALL),
by_user AS (SELECT s."user", s.dt, count(*) FILTER (act = 3) AS v, count(*) FILTER (act = 2) AS c
            FROM (SELECT DISTINCT "user", dt FROM samples) s JOIN log l ON l."user" = s."user" AND l.dt BETWEEN s.dt - 7 AND s.dt - 1 GROUP BY ALL),
by_store AS (SELECT s.store, s.dt, count(*) FILTER (act = 3) AS v, count(*) FILTER (act = 2) AS c
             FROM (SELECT DISTINCT store, dt FROM samples) s JOIN log l ON l.store = s.store AND l.dt BETWEEN s.dt - 7 AND s.dt - 1 GROUP BY ALL),
by_pair AS (SELECT s."user", s.store, s.dt, count(*) AS c
            FROM (SELECT DISTINCT "user", store, dt FROM samples) s
            JOIN log l ON l."user" = s."user" AND l.store = s.store AND l.dt BETWEEN s.dt - 7 AND s.dt - 1 AND l.act = 2 GROUP BY ALL)
SELECT s.request, s."user", s.store, s.dt, s.label, coalesce(u.v, 0), coalesce(u.c, 0), coalesce(t.v, 0), coalesce(t.c, 0), coalesce(p.c, 0)
FROM samples s LEFT JOIN by_user u ON u."user" = s."user" AND u.dt = s.dt
LEFT JOIN by_store t ON t.store = s.store AND t.dt = s.dt
LEFT JOIN by_pair p ON p."user" = s."user" AND p.store = s.store AND p.dt = s.dt
