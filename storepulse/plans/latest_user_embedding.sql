-- Newest non-null vector per (user, version) strictly between 2026-11-01 00:00:00 and
-- 2026-11-30 23:59:59 (ties: the larger vector).
SELECT "user", version, max(ts) AS ts, arg_max(vector, (ts, vector)) AS vector
FROM user_vectors
WHERE ts > TIMESTAMP '2026-11-01 00:00:00' AND ts < TIMESTAMP '2026-11-30 23:59:59' AND vector IS NOT NULL
GROUP BY "user", version
