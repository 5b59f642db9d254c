-- Requests per (page, city of the first surviving store with a city, any survivor in store
-- cat1 10), where survivors = recalled minus filtered as an ordered multiset difference.
WITH lists AS (
  SELECT request, page,
         list_transform(list_filter(string_split(regexp_replace(coalesce(recalled, ''), '[\[\]\s]', '', 'g'), ','),
                                    lambda p: regexp_full_match(p, '-?[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)) AS rec,
         list_transform(list_filter(string_split(regexp_replace(coalesce(filtered, ''), '[\[\]\s]', '', 'g'), ','),
                                    lambda p: regexp_full_match(p, '-?[0-9]+')), lambda p: TRY_CAST(p AS BIGINT)) AS fil
  FROM request_log
),
elems AS (
  SELECT request, page, fil, unnest(list_filter(rec, lambda x: x IS NOT NULL)) AS s,
         unnest(range(1, len(list_filter(rec, lambda x: x IS NOT NULL)) + 1)) AS pos
  FROM lists
),
occ AS (
  SELECT *, row_number() OVER (PARTITION BY request, s ORDER BY pos) AS k,
         len(list_filter(fil, lambda y: y = s)) AS removed
  FROM elems
),
survivors AS (SELECT request, s, pos FROM occ WHERE k > removed),
with_store AS (
  SELECT v.request, v.pos, p.city, p.cat1 FROM survivors v LEFT JOIN store_profile p ON v.s = p.store
),
per_request AS (
  SELECT l.request, l.page,
         coalesce((SELECT w.city FROM with_store w WHERE w.request = l.request AND w.city IS NOT NULL AND w.city <> ''
                   ORDER BY w.pos LIMIT 1), '') AS city,
         coalesce((SELECT bool_or(w.cat1 = 10) FROM with_store w WHERE w.request = l.request), false) AS in_category
  FROM lists l
)
SELECT page, city, in_category, count(*) AS requests FROM per_request GROUP BY page, city, in_category
