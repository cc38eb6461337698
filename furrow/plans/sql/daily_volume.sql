SELECT c.day_date AS convertedDate, c.weekName, coalesce(n, 0) AS tickets
FROM cal c LEFT JOIN (SELECT convertedDate, count(*) AS n FROM mart GROUP BY 1) m
  ON m.convertedDate = c.day_date
