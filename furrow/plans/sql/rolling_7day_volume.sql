, d AS (SELECT DistrictName, convertedDate, count(*) AS tickets FROM staged
        WHERE convertedDate IS NOT NULL GROUP BY ALL)
SELECT a.DistrictName, a.convertedDate, a.tickets, sum(b.tickets) AS last7
FROM d a JOIN d b ON a.DistrictName IS NOT DISTINCT FROM b.DistrictName
  AND b.convertedDate BETWEEN a.convertedDate - 6 AND a.convertedDate
GROUP BY a.DistrictName, a.convertedDate, a.tickets
