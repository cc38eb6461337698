, best AS (SELECT name_key, latitude FROM (
  SELECT lower(query_name) AS name_key, latitude,
         row_number() OVER (PARTITION BY lower(query_name)
                            ORDER BY looked_up_at DESC, latitude, longitude) AS r
  FROM place_lookup WHERE candidate_rank = 1) WHERE r = 1),
n AS (SELECT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName FROM ticket_rows)
SELECT n.BlockName, count(*) AS tickets FROM n LEFT JOIN best b ON lower(n.BlockName) = b.name_key
WHERE n.BlockName IS NOT NULL AND n.BlockName NOT IN ('', '0') AND b.latitude IS NULL
GROUP BY n.BlockName
