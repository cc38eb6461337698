SELECT year, month, blocks, min(latitude) AS latitude, min(longitude) AS longitude,
       count(*) AS tickets
FROM mart GROUP BY year, month, blocks
