SELECT _season AS Season, Crops, CAST(year(convertedDate) AS INTEGER) AS year,
       count(*) AS tickets
FROM cleaned WHERE src = 'wb' GROUP BY ALL
