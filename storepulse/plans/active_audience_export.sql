-- Distinct identified users clicking during 2026-10-31 .. 2026-11-30 as 'aud_' key-value
-- records tagged '20261130_30', expiring 2026-12-31.
SELECT 'aud_' || "user" AS key, "user", '20261130_30' AS value, DATE '2026-11-30' AS dt,
       TIMESTAMP '2026-12-31 00:00:00' AS expires_at
FROM (SELECT DISTINCT "user" FROM user_actions
      WHERE lower(trim(event_type)) = 'click' AND "user" IS NOT NULL AND "user" <> ''
        AND dt BETWEEN DATE '2026-10-31' AND DATE '2026-11-30')
