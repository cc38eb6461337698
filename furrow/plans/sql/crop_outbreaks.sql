, weekly AS (
  SELECT DistrictName, Crops, CAST(date_trunc('week', convertedDate) AS DATE) AS week,
         count(*) AS tickets
  FROM staged WHERE convertedDate IS NOT NULL AND Crops <> '' GROUP BY ALL),
surges AS (
  SELECT w.DistrictName, w.Crops, w.week, w.tickets,
         coalesce(sum(p.tickets), 0) AS s, coalesce(sum(p.tickets * p.tickets), 0) AS q
  FROM weekly w LEFT JOIN weekly p
    ON p.DistrictName IS NOT DISTINCT FROM w.DistrictName AND p.Crops = w.Crops
   AND p.week < w.week AND p.week >= w.week - 56
  GROUP BY ALL
  HAVING w.tickets >= 5 AND 8 * w.tickets > s
     AND (8 * w.tickets - s) * (8 * w.tickets - s) > 9 * (8 * q - s * s)
     AND w.week >= (SELECT min(week) FROM weekly) + 56),
above AS (  -- weeks above the limit of a surge, numbered from 0
  SELECT s.DistrictName, s.Crops, s.week AS start, w.week,
         row_number() OVER (PARTITION BY s.DistrictName, s.Crops, s.week
                            ORDER BY w.week) - 1 AS n
  FROM surges s JOIN weekly w
    ON w.DistrictName IS NOT DISTINCT FROM s.DistrictName AND w.Crops = s.Crops
   AND w.week >= s.week AND 8 * w.tickets > s.s
   AND (8 * w.tickets - s.s) * (8 * w.tickets - s.s) > 9 * (8 * s.q - s.s * s.s)),
runs AS (
  SELECT DistrictName, Crops, start, max(week) AS last FROM above
  WHERE week = start + CAST(7 * n AS INTEGER) GROUP BY ALL),
linked AS (
  SELECT r.*, (SELECT min(o.start) FROM runs o
               WHERE o.DistrictName IS NOT DISTINCT FROM r.DistrictName
                 AND o.Crops = r.Crops AND o.start > r.last) AS following
  FROM runs r),
outbreaks AS (
  WITH RECURSIVE chain AS (
    SELECT * FROM linked QUALIFY row_number() OVER (
      PARTITION BY DistrictName, Crops ORDER BY start) = 1
    UNION ALL
    SELECT l.* FROM chain c JOIN linked l
      ON l.DistrictName IS NOT DISTINCT FROM c.DistrictName AND l.Crops = c.Crops
     AND l.start = c.following)
  SELECT * FROM chain),
asked AS (
  SELECT o.DistrictName, o.Crops, o.start, s.QueryText, count(*) AS n
  FROM outbreaks o JOIN staged s
    ON s.DistrictName IS NOT DISTINCT FROM o.DistrictName AND s.Crops = o.Crops
   AND s.convertedDate >= o.start AND s.convertedDate < o.last + 7
  WHERE s.QueryText <> '' GROUP BY o.DistrictName, o.Crops, o.start, s.QueryText
  QUALIFY row_number() OVER (PARTITION BY o.DistrictName, o.Crops, o.start
                             ORDER BY n DESC, s.QueryText) = 1)
SELECT o.DistrictName, o.Crops, o.start AS first_week, o.last AS last_week,
       CAST((o.last - o.start) // 7 + 1 AS INTEGER) AS weeks,
       CAST(sum(w.tickets) AS BIGINT) AS tickets, max(w.tickets) AS peak,
       any_value(a.QueryText) AS top_question
FROM outbreaks o
JOIN weekly w ON w.DistrictName IS NOT DISTINCT FROM o.DistrictName AND w.Crops = o.Crops
 AND w.week BETWEEN o.start AND o.last
LEFT JOIN asked a ON a.DistrictName IS NOT DISTINCT FROM o.DistrictName
 AND a.Crops = o.Crops AND a.start = o.start
GROUP BY o.DistrictName, o.Crops, o.start, o.last
