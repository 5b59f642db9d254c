-- Each vertex with the sorted neighbours over both edge directions, duplicates kept.
SELECT vertex, list_sort(list(n)) AS neighbours
FROM (SELECT src AS vertex, dst AS n FROM item_edges UNION ALL SELECT dst AS vertex, src AS n FROM item_edges)
GROUP BY vertex
