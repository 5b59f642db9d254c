-- Per day: sessions (gap >= 1800 s) over catalog-day views with a barcode, those in which one
-- barcode was viewed as at least two distinct items, users, and users with such a session.
WITH bc AS (
  SELECT DISTINCT dt, item, barcode FROM shop_catalog WHERE barcode IS NOT NULL AND barcode <> ''
),
v AS (
  SELECT a.dt, a."user", a.ts, a.item, b.barcode
  FROM user_actions a JOIN bc b ON a.dt = b.dt AND a.item = b.item
  WHERE lower(trim(a.event_type)) = 'view' AND a."user" IS NOT NULL AND a."user" <> ''
),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800 * 1000000 THEN 1 ELSE 0 END AS s
  FROM v WINDOW w AS (PARTITION BY dt, "user" ORDER BY ts)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY dt, "user" ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS session
  FROM flagged
),
per_barcode AS (
  SELECT dt, "user", session, barcode, count(DISTINCT item) AS items FROM numbered GROUP BY ALL
),
per_session AS (
  SELECT dt, "user", session, max(items) >= 2 AS comparing FROM per_barcode GROUP BY ALL
)
SELECT dt, count(*) FILTER (WHERE comparing) AS comparing_sessions, count(*) AS sessions,
       count(DISTINCT "user") AS users, count(DISTINCT "user") FILTER (WHERE comparing) AS comparing_users
FROM per_session GROUP BY dt
