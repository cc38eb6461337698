, u AS (SELECT *, 1 AS a, 0 AS r FROM refreshed_mart
        UNION ALL SELECT *, 0, 1 FROM mart),
c AS (SELECT Sector, Category, Crops, QueryType, QueryText, StateName, DistrictName, blocks,
             latitude, longitude, convertedDate, day, month, MonthName, quarter, weekName,
             weekDay, year, kccEng, sum(a) AS na, sum(r) AS nr FROM u GROUP BY ALL)
SELECT CASE WHEN na > nr THEN 'added' ELSE 'removed' END AS side,
       Sector, Category, Crops, QueryType, QueryText, StateName, DistrictName, blocks,
       latitude, longitude, convertedDate, day, month, MonthName, quarter, weekName,
       weekDay, year, kccEng, CAST(abs(na - nr) AS BIGINT) AS copies
FROM c WHERE na <> nr
