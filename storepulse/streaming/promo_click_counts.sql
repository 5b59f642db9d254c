-- Distinct promotion-shelf clicks per (dt, store, item); exact repeated rows count once.
SELECT dt, store, item, count(*) AS clicks
FROM (SELECT DISTINCT * FROM user_actions
      WHERE lower(trim(event_type)) = 'click' AND item IS NOT NULL AND starts_with(attributes['shelf'], 'promo_'))
GROUP BY dt, store, item
