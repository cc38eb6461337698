SELECT BlockName, min(convertedDate) AS first_date, max(convertedDate) AS last_date,
       count(*) AS tickets,
       count(DISTINCT year(convertedDate) * 12 + month(convertedDate)) AS active_months
FROM staged WHERE BlockName IS NOT NULL GROUP BY BlockName
