, m AS (SELECT Crops, year, month, count(*) AS tickets FROM mart
        WHERE Crops IS NOT NULL AND Crops <> '' AND year IS NOT NULL GROUP BY ALL)
SELECT a.Crops, a.year, a.month, a.tickets, b.tickets AS last_year,
       (a.tickets - b.tickets) / b.tickets AS change
FROM m a LEFT JOIN m b ON a.Crops = b.Crops AND a.month = b.month AND b.year = a.year - 1
