SELECT year, month, convertedDate, tickets FROM (
  SELECT CAST(year(convertedDate) AS INTEGER) AS year, CAST(month(convertedDate) AS INTEGER) AS month,
         convertedDate, count(*) AS tickets,
         max(count(*)) OVER (PARTITION BY year(convertedDate), month(convertedDate)) AS top
  FROM staged WHERE convertedDate IS NOT NULL GROUP BY convertedDate)
WHERE tickets = top
