SELECT grouping(Sector) = 0 AS by_sector, grouping(QueryType) = 0 AS by_type,
       Sector, QueryType, count(*) AS tickets
FROM mart GROUP BY CUBE (Sector, QueryType)
