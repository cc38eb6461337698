, weekly AS (
  SELECT DistrictName, Crops, CAST(date_trunc('week', convertedDate) AS DATE) AS week_start,
         count(*) AS tickets
  FROM staged WHERE convertedDate IS NOT NULL AND Crops <> '' GROUP BY ALL),
history AS (
  SELECT w.DistrictName, w.Crops, w.week_start, w.tickets,
         coalesce(sum(p.tickets), 0) AS s, coalesce(sum(p.tickets * p.tickets), 0) AS q
  FROM weekly w LEFT JOIN weekly p
    ON p.DistrictName IS NOT DISTINCT FROM w.DistrictName AND p.Crops = w.Crops
   AND p.week_start < w.week_start AND p.week_start >= w.week_start - 56
  GROUP BY ALL)
SELECT DistrictName, Crops, week_start, tickets, CAST(s AS DOUBLE) / 8 AS usual
FROM history
WHERE tickets >= 5 AND 8 * tickets > s
  AND (8 * tickets - s) * (8 * tickets - s) > 9 * (8 * q - s * s)
  AND week_start >= (SELECT min(week_start) FROM weekly) + 56
