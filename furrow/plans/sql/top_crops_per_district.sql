SELECT DistrictName, CAST(rank AS INTEGER) AS rank, Crops, tickets FROM (
  SELECT DistrictName, Crops, tickets,
         row_number() OVER (PARTITION BY DistrictName ORDER BY tickets DESC, Crops) AS rank
  FROM (SELECT DistrictName, Crops, count(*) AS tickets FROM mart
        WHERE Crops IS NOT NULL AND Crops <> '' GROUP BY ALL))
WHERE rank <= 5
