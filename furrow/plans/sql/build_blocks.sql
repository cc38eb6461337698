, names AS (SELECT DISTINCT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName
            FROM ticket_rows),
best AS (SELECT name_key, latitude, longitude FROM (
  SELECT lower(query_name) AS name_key, latitude, longitude,
         row_number() OVER (PARTITION BY lower(query_name)
                            ORDER BY looked_up_at DESC, latitude, longitude) AS r
  FROM place_lookup WHERE candidate_rank = 1) WHERE r = 1)
SELECT n.BlockName, b.latitude, b.longitude FROM names n
LEFT JOIN best b ON lower(n.BlockName) = b.name_key
WHERE n.BlockName IS NOT NULL AND n.BlockName NOT IN ('', '0')
