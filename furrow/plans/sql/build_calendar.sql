SELECT strftime(d, '%Y-%m-%dT%H:%M:%S') AS date, day, weekday, month, year, quarter,
       weekName, MonthName
FROM (SELECT CAST(day_date AS TIMESTAMP) AS d, * FROM cal)
