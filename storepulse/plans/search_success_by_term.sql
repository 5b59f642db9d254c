WITH raw AS (
  SELECT "user", ts, regexp_replace(lower(CASE WHEN trim(attributes['label_word']) <> '' THEN attributes['label_word']
                                             ELSE attributes['keyword'] END), '\s+', '', 'g') AS term
  FROM user_actions WHERE lower(trim(event_type)) = 'search' AND "user" <> ''),
searches AS (SELECT DISTINCT * FROM raw WHERE term <> ''),
terms AS (SELECT DISTINCT term FROM searches),
titles AS (SELECT DISTINCT item, regexp_replace(lower(item_name), '\s+', '', 'g') AS title FROM shop_catalog WHERE dt = DATE '2026-11-30'),
fits AS (SELECT DISTINCT term, item FROM terms JOIN titles ON contains(title, term)),
supply AS (SELECT term, count(*) AS items FROM fits
           WHERE item IN (SELECT item FROM shop_catalog WHERE dt = DATE '2026-11-30' AND on_sale) GROUP BY term),
hits AS (SELECT DISTINCT s."user", s.ts, s.term FROM searches s
         JOIN user_actions a ON a."user" = s."user" AND a.ts::DATE = s.ts::DATE AND a.ts >= s.ts AND lower(trim(a.event_type)) = 'click'
         JOIN fits f ON f.term = s.term AND f.item = a.item)
SELECT s.term, count(*), count(DISTINCT s."user"), count(h.term), count(h.term) / count(*), coalesce(any_value(p.items), 0)
FROM searches s LEFT JOIN hits h ON h."user" = s."user" AND h.ts = s.ts AND h.term = s.term
LEFT JOIN supply p ON p.term = s.term GROUP BY s.term
