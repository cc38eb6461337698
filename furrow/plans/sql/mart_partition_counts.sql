SELECT year, MonthName, count(*) AS "rows" FROM mart GROUP BY year, MonthName
