-- Sessions per (dt, user): a new session at the first event and at every gap of at least
-- 1800 seconds; start, end, events and distinct items per session.
WITH ev AS (
  SELECT dt, "user", ts, item FROM user_actions WHERE "user" IS NOT NULL AND "user" <> ''
),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800 * 1000000 THEN 1 ELSE 0 END AS s
  FROM ev WINDOW w AS (PARTITION BY dt, "user" ORDER BY ts)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY dt, "user" ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS session
  FROM flagged
)
SELECT dt, "user", CAST(session AS INTEGER) AS session, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events, count(DISTINCT item) AS items
FROM numbered GROUP BY dt, "user", session
