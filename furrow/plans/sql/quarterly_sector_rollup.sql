SELECT CAST(3 - (grouping(year) + grouping(quarter) + grouping(Sector)) AS INTEGER) AS level,
       year, quarter, Sector, count(*) AS tickets
FROM mart GROUP BY ROLLUP (year, quarter, Sector)
