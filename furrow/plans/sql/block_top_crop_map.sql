, placed AS (SELECT * FROM mart WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
top AS (SELECT blocks, Crops, n FROM (
  SELECT blocks, Crops, count(*) AS n,
         row_number() OVER (PARTITION BY blocks ORDER BY count(*) DESC, Crops) AS r
  FROM placed WHERE Crops IS NOT NULL AND Crops <> '' GROUP BY blocks, Crops) WHERE r = 1)
SELECT p.blocks, p.latitude, p.longitude, p.tickets, t.Crops AS top_crop,
       coalesce(t.n, 0) AS top_crop_tickets
FROM (SELECT blocks, min(latitude) AS latitude, min(longitude) AS longitude, count(*) AS tickets
      FROM placed GROUP BY blocks) p LEFT JOIN top t ON p.blocks = t.blocks
