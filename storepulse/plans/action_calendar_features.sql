-- Calendar columns of every behaviour event from its wall-clock time.
SELECT request, "user", store, ts, strftime(ts, '%Y%m%d') AS day_key, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, dayofweek(ts) IN (0, 6) AS weekend,
       CASE WHEN hour(ts) BETWEEN 5 AND 9 THEN 1 WHEN hour(ts) BETWEEN 10 AND 13 THEN 2
            WHEN hour(ts) BETWEEN 14 AND 16 THEN 3 WHEN hour(ts) BETWEEN 17 AND 21 THEN 4 ELSE 5 END AS meal
FROM user_actions
