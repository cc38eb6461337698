, kept AS (
  SELECT trim(source_text, ' ') AS source_key, target_text, stored_at
  FROM translation_memory WHERE stored_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
translations AS (
  SELECT source_key, target_text FROM kept WHERE target_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY stored_at DESC, target_text) = 1
  UNION ALL
  SELECT source_key, target_text FROM lookup
  WHERE source_key <> '' AND source_key NOT IN (
    SELECT source_key FROM kept WHERE source_key IS NOT NULL)),
names AS (
  SELECT DISTINCT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName FROM raw_all
  WHERE CASE src WHEN 'wb' THEN workbook NOT IN (SELECT workbook FROM backfill_names)
                 WHEN 'api' THEN workbook IN (SELECT workbook FROM backfill_names) END),
places AS (
  SELECT lower(query_name) AS name_key, latitude, longitude FROM place_lookup
  WHERE candidate_rank = 1
  QUALIFY row_number() OVER (PARTITION BY lower(query_name)
                             ORDER BY looked_up_at DESC, latitude, longitude) = 1),
all_blocks AS (
  SELECT block_key, blocks, latitude, longitude FROM blocks
  UNION ALL (
  SELECT lower(n.BlockName), n.BlockName, p.latitude, p.longitude
  FROM names n LEFT JOIN places p ON lower(n.BlockName) = p.name_key
  WHERE n.BlockName NOT IN ('', '0', 'BlockName')
    AND lower(n.BlockName) NOT IN (SELECT block_key FROM blocks)
  QUALIFY row_number() OVER (PARTITION BY lower(n.BlockName) ORDER BY n.BlockName) = 1))
SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
       s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
       c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
       c.year, t.target_text AS kccEng
FROM refreshed_staged s
LEFT JOIN all_blocks b ON s.BlockName = b.block_key
LEFT JOIN cal c ON s.convertedDate = c.day_date
LEFT JOIN translations t ON s.kcc = t.source_key
WHERE s.createdTime IS NOT NULL AND s.BlockName IS NOT NULL AND s.Crops IS NOT NULL
