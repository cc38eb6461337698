, home AS (
  SELECT BlockName, DistrictName FROM (
    SELECT BlockName, DistrictName,
           row_number() OVER (PARTITION BY BlockName ORDER BY count(*) DESC, DistrictName) AS r
    FROM staged WHERE BlockName IS NOT NULL AND DistrictName IS NOT NULL
    GROUP BY BlockName, DistrictName) WHERE r = 1),
placed AS (
  SELECT b.blocks, h.DistrictName, b.latitude, b.longitude
  FROM blocks b JOIN home h ON b.block_key = h.BlockName
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL),
centre AS (
  SELECT DistrictName, median(latitude) AS clat, median(longitude) AS clon
  FROM placed GROUP BY DistrictName),
dist AS (
  SELECT p.*, 2 * 6371.0 * asin(least(sqrt(
           pow(sin(radians(c.clat - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(c.clat))
             * pow(sin(radians(c.clon - p.longitude) / 2), 2)), 1.0)) AS km
  FROM placed p JOIN centre c ON p.DistrictName = c.DistrictName)
SELECT blocks, DistrictName, latitude, longitude, km FROM dist WHERE km > 100
