SELECT convertedDate, count(*) AS tickets FROM staged
WHERE convertedDate IS NULL OR convertedDate NOT IN (SELECT day_date FROM cal)
GROUP BY convertedDate
