SELECT col AS "column", n AS nulls, n = 0 AS passed FROM (
  SELECT 'createdTime' AS col, count(*) FILTER (WHERE createdTime IS NULL) AS n FROM staged
  UNION ALL SELECT 'BlockName', count(*) FILTER (WHERE BlockName IS NULL) FROM staged
  UNION ALL SELECT 'Crops', count(*) FILTER (WHERE Crops IS NULL) FROM staged
  UNION ALL SELECT 'any', count(*) FILTER (WHERE createdTime IS NULL OR BlockName IS NULL OR Crops IS NULL) FROM staged)
