-- Per store, item -> click count summed over its daily maps (equal to the total clicks).
WITH daily AS (
  SELECT store, dt, item, count(*) AS n FROM user_actions
  WHERE lower(trim(event_type)) = 'click' AND item IS NOT NULL GROUP BY store, dt, item
),
total AS (SELECT store, item, sum(n)::BIGINT AS n FROM daily GROUP BY store, item)
SELECT store, map_from_entries(list(struct_pack(k := item, v := n))) AS counts FROM total GROUP BY store
