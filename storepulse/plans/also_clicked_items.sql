WITH clicked AS (SELECT DISTINCT "user", store, item FROM user_actions
                 WHERE dt BETWEEN DATE '2026-10-31' AND DATE '2026-11-30' AND lower(trim(event_type)) = 'click' AND "user" <> '' AND item IS NOT NULL),
n AS (SELECT store, item, count(*) AS n FROM clicked GROUP BY store, item),
pairs AS (SELECT a.store, a.item, b.item AS other_item, count(*) AS users
          FROM clicked a JOIN clicked b ON a."user" = b."user" AND a.store = b.store AND a.item <> b.item GROUP BY ALL),
scored AS (SELECT p.*, round(p.users / sqrt(x.n * y.n), 6) AS score FROM pairs p
           JOIN n x ON x.store = p.store AND x.item = p.item JOIN n y ON y.store = p.store AND y.item = p.other_item)
SELECT store, item, row_number() OVER (PARTITION BY store, item ORDER BY score DESC, other_item) AS rank, other_item, users, score
FROM scored QUALIFY rank <= 20
