, known AS (
  SELECT fetch_id, DistrictCd || '/' || Year || '_' || Month || 'extracts.xlsx' AS workbook
  FROM audited
  WHERE outcome = 'ok' AND fetched_at <= TIMESTAMPTZ '2024-08-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY DistrictCd, Year, Month
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1),
tickets AS (
  SELECT * FROM staged_all
  WHERE CASE WHEN src = 'wb' THEN workbook NOT IN (SELECT workbook FROM known)
             ELSE fetch_id IN (SELECT fetch_id FROM known) END),
translations AS (
  SELECT trim(source_text, ' ') AS source_key, target_text FROM translation_memory
  WHERE target_text IS NOT NULL AND stored_at <= TIMESTAMPTZ '2024-08-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY trim(source_text, ' ')
                             ORDER BY stored_at DESC, target_text) = 1),
names AS (
  SELECT DISTINCT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName FROM raw_all
  WHERE CASE WHEN src = 'wb' THEN workbook NOT IN (SELECT workbook FROM known)
             ELSE fetch_id IN (SELECT fetch_id FROM known) END),
places AS (
  SELECT lower(query_name) AS name_key, latitude, longitude FROM place_lookup
  WHERE candidate_rank = 1 AND looked_up_at <= TIMESTAMPTZ '2024-08-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY lower(query_name)
                             ORDER BY looked_up_at DESC, latitude, longitude) = 1),
found AS (
  SELECT n.BlockName AS blocks, lower(n.BlockName) AS block_key, p.latitude, p.longitude
  FROM names n LEFT JOIN places p ON lower(n.BlockName) = p.name_key
  WHERE n.BlockName NOT IN ('', '0', 'BlockName')
  QUALIFY row_number() OVER (PARTITION BY lower(n.BlockName) ORDER BY n.BlockName) = 1)
SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
       s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
       c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
       c.year, t.target_text AS kccEng
FROM tickets s
LEFT JOIN found b ON s.BlockName = b.block_key
LEFT JOIN cal c ON s.convertedDate = c.day_date
LEFT JOIN translations t ON s.kcc = t.source_key
WHERE s.createdTime IS NOT NULL AND s.BlockName IS NOT NULL AND s.Crops IS NOT NULL
