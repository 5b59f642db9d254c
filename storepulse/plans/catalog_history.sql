WITH days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS nth FROM (SELECT DISTINCT dt FROM shop_catalog)),
items AS (SELECT item, dt, min(price) AS price, bool_or(on_sale) AS on_sale FROM shop_catalog GROUP BY item, dt),
-- in a run of equal consecutive days, the day number and the row number grow together
runs AS (SELECT item, dt, price, on_sale, nth - row_number() OVER (PARTITION BY item, price, on_sale ORDER BY nth) AS run
         FROM items JOIN days USING (dt))
SELECT item, min(dt), max(dt), price, on_sale, max(dt) = (SELECT max(dt) FROM days) FROM runs GROUP BY item, price, on_sale, run
