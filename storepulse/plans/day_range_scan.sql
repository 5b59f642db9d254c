-- Behaviour-log rows filed under days 2026-11-30 .. 2026-11-30 (end day, lookback 0), as stored.
SELECT dt, ts, request, "user", store, item, product, event_type, page, attributes
FROM user_actions
WHERE dt BETWEEN DATE '2026-11-30' AND DATE '2026-11-30'
