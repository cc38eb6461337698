SELECT CAST(year(convertedDate) AS INTEGER) AS year, CAST(month(convertedDate) AS INTEGER) AS month,
       count(*) AS tickets,
       count(*) FILTER (WHERE kcc IS NOT NULL AND kcc <> '') AS answered,
       count(*) FILTER (WHERE kccEng IS NOT NULL) AS translated,
       CASE WHEN answered = 0 THEN NULL ELSE translated / answered END AS share
FROM staged GROUP BY 1, 2
