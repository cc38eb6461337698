, names AS (SELECT DISTINCT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName
            FROM ticket_rows),
best AS (SELECT name_key, latitude, longitude FROM (
  SELECT lower(query_name) AS name_key, latitude, longitude,
         row_number() OVER (PARTITION BY lower(query_name)
                            ORDER BY looked_up_at DESC, latitude, longitude) AS r
  FROM place_lookup WHERE candidate_rank = 1) WHERE r = 1),
found AS (
  SELECT n.BlockName AS blocks, lower(n.BlockName) AS block_key, b.latitude, b.longitude
  FROM names n LEFT JOIN best b ON lower(n.BlockName) = b.name_key
  WHERE n.BlockName NOT IN ('', '0', 'BlockName')
  QUALIFY row_number() OVER (PARTITION BY lower(n.BlockName) ORDER BY n.BlockName) = 1)
SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
       s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
       c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
       c.year, s.kccEng
FROM staged s
LEFT JOIN found b ON s.BlockName = b.block_key
LEFT JOIN cal c ON s.convertedDate = c.day_date
