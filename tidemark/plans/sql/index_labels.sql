-- vip labels as text, by count descending, ties by text ascending.
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS index
FROM (SELECT CAST(vip AS VARCHAR) AS label, count(*) AS rows FROM active_player WHERE vip IS NOT NULL GROUP BY 1)
