SELECT s.BlockName,
       CASE WHEN b.block_key IS NULL THEN 'no_dimension_row' ELSE 'no_coordinates' END AS reason,
       s.tickets
FROM (SELECT BlockName, count(*) AS tickets FROM staged GROUP BY BlockName) s
LEFT JOIN blocks b ON s.BlockName = b.block_key
WHERE b.block_key IS NULL OR b.latitude IS NULL OR b.longitude IS NULL
