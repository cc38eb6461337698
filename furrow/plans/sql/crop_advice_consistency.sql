, stripped AS (
  SELECT regexp_replace(Crops, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS Crops,
         regexp_replace(QueryText, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS QueryText,
         regexp_replace(kcc, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS kcc
  FROM staged)
SELECT Crops, QueryText, count(*) AS tickets, count(DISTINCT kcc) AS answers
FROM stripped WHERE Crops <> '' AND QueryText <> '' AND kcc <> ''
GROUP BY Crops, QueryText
