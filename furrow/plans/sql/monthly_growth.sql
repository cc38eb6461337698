, m AS (SELECT DistrictName, year, month, count(*) AS tickets, year * 12 + month - 1 AS mi
        FROM mart WHERE year IS NOT NULL GROUP BY DistrictName, year, month)
SELECT a.DistrictName, a.year, a.month, a.tickets, b.tickets AS prev_tickets,
       (a.tickets - b.tickets) / b.tickets AS change
FROM m a LEFT JOIN m b ON a.DistrictName IS NOT DISTINCT FROM b.DistrictName AND b.mi = a.mi - 1
