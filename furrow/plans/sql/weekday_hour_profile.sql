SELECT CAST(isodow(convertedDate) - 1 AS INTEGER) AS weekday, createdHour AS hour,
       count(*) AS tickets
FROM staged WHERE convertedDate IS NOT NULL AND createdHour IS NOT NULL GROUP BY 1, 2
