-- Shared definitions: the translation lookup, cleaned and staged tickets,
-- the block dimension, the default daily calendar and the mart rows.
WITH
audited AS (
  SELECT *,
         CASE WHEN status IS NULL THEN 'timeout'
              WHEN status <> 200 THEN 'http_error'
              WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_exists(body, '$.Response') THEN 'ok'
              ELSE 'bad_json' END AS outcome
  FROM api_bodies
),
good AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY DistrictCd, Year, Month
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS g
    FROM audited WHERE outcome = 'ok') WHERE g = 1
),
records AS (
  SELECT a.fetch_id, a.DistrictCd, a.Year, a.Month,
         a.DistrictCd || '/' || a.Year || '_' || a.Month || 'extracts.xlsx' AS workbook,
         CAST(i + 1 AS INTEGER) AS record_no,
         json_extract(a.body, '$.data[' || i || ']') AS rec
  FROM audited a,
       range(CAST(coalesce(json_array_length(a.body, '$.data'), 0) AS BIGINT)) r(i)
  WHERE a.outcome = 'ok'
),
fields AS (
  SELECT fetch_id, record_no, DistrictCd, Year, Month, workbook,
         json_extract_string(rec, '$.Season') AS Season,
         json_extract_string(rec, '$.Sector') AS Sector,
         json_extract_string(rec, '$.Category') AS Category,
         json_extract_string(rec, '$.Crop') AS Crop,
         json_extract_string(rec, '$.QueryType') AS QueryType,
         json_extract_string(rec, '$.QueryText') AS QueryText,
         json_extract_string(rec, '$.KccAns') AS KccAns,
         json_extract_string(rec, '$.StateName') AS StateName,
         json_extract_string(rec, '$.DistrictName') AS DistrictName,
         json_extract_string(rec, '$.BlockName') AS BlockName,
         json_extract_string(rec, '$.CreatedOn') AS CreatedOn
  FROM records
),
backfill_good AS (
  SELECT * FROM good
  WHERE DistrictCd IN (SELECT DistrictCd FROM district_codes)
    AND Year = '2024' AND Month IN ('6', '7', '8', '9', '10', '11', '12')
),
backfill_names AS (
  SELECT DistrictCd || '/' || Year || '_' || Month || 'extracts.xlsx' AS workbook
  FROM backfill_good
),
raw_all AS (
  SELECT 'wb' AS src, NULL AS fetch_id, workbook, Season, Sector, Category, Crop, QueryType, QueryText,
         KccAns, StateName, DistrictName, BlockName, CreatedOn FROM ticket_rows
  UNION ALL
  SELECT CASE WHEN fetch_id IN (SELECT fetch_id FROM good) THEN 'api' ELSE 'earlier' END,
         fetch_id, workbook, Season, Sector, Category, Crop, QueryType, QueryText,
         KccAns, StateName, DistrictName, BlockName, CreatedOn FROM fields
),
lookup AS (
  SELECT source_key, target_text, stored_at FROM (
    SELECT trim(source_text, ' ') AS source_key, target_text, stored_at,
           row_number() OVER (PARTITION BY trim(source_text, ' ')
                              ORDER BY stored_at DESC, target_text) AS rn
    FROM translation_memory WHERE target_text IS NOT NULL) WHERE rn = 1
),
cleaned0 AS (
  SELECT src, fetch_id, workbook,
         trim(lower(Sector), ' ') AS Sector,
         trim(lower(Category), ' ') AS Category,
         trim(lower(QueryType), ' ') AS QueryType,
         trim(lower(QueryText), ' ') AS QueryText,
         trim(lower(StateName), ' ') AS StateName,
         trim(lower(DistrictName), ' ') AS DistrictName,
         trim(lower(BlockName), ' ') AS BlockName,
         trim(lower(split_part(KccAns, chr(10), 1)), ' ') AS kcc,
         trim(lower(split_part(Crop, '(', 1)), ' ') AS Crops,
         string_split(trim(lower(CreatedOn), ' '), 't') AS _parts,
         CreatedOn AS _raw_created,
         trim(lower(Season), ' ') AS _season
  FROM raw_all
),
cleaned AS (
  SELECT * EXCLUDE (_parts, _dp),
         CAST(month(convertedDate) AS INTEGER) AS createdMonth,
         CAST(day(convertedDate) AS INTEGER) AS createdDay,
         CASE WHEN regexp_matches(createdTime, '^([01][0-9]|2[0-3]):')
              THEN CAST(substr(createdTime, 1, 2) AS INTEGER) END AS createdHour
  FROM (
    SELECT *, _parts[2] AS createdTime, _parts[1] AS _dp,
           CASE WHEN regexp_matches(_parts[1], '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')
                THEN TRY_CAST(substr(_parts[1], 1, 10) AS DATE) END AS convertedDate
    FROM cleaned0)
),
staged_all AS (
  SELECT c.src, c.fetch_id, c.workbook, c.Sector, c.Category, c.QueryType, c.QueryText, c.StateName,
         c.DistrictName, c.BlockName, c.kcc, c.Crops, c.createdTime, c.convertedDate,
         c.createdMonth, c.createdDay, c.createdHour, l.target_text AS kccEng
  FROM cleaned c LEFT JOIN lookup l ON c.kcc = l.source_key
),
staged AS (SELECT * EXCLUDE (src, fetch_id) FROM staged_all WHERE src = 'wb'),
api_staged AS (SELECT * EXCLUDE (src, fetch_id) FROM staged_all WHERE src = 'api'),
refreshed_staged AS (
  SELECT * FROM staged WHERE workbook NOT IN (SELECT workbook FROM backfill_names)
  UNION ALL
  SELECT * FROM api_staged WHERE workbook IN (SELECT workbook FROM backfill_names)
),
blk_lines AS (
  SELECT BlockName,
         CASE WHEN regexp_matches(latitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(longitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
  FROM block_points WHERE BlockName IS NOT NULL AND BlockName <> 'BlockName'
),
blocks AS (
  SELECT block_key, blocks, latitude, longitude FROM (
    SELECT lower(BlockName) AS block_key, BlockName AS blocks, latitude, longitude,
           row_number() OVER (PARTITION BY lower(BlockName)
             ORDER BY (latitude IS NULL OR longitude IS NULL), BlockName,
                      latitude NULLS FIRST, longitude NULLS FIRST) AS rn
    FROM blk_lines) WHERE rn = 1
),
cal AS (
  SELECT CAST(d AS DATE) AS day_date,
         CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
         CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, dayname(d) AS weekName,
         monthname(d) AS MonthName
  FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
),
mart AS (
  SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
         s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
         c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
         c.year, s.kccEng
  FROM staged s
  LEFT JOIN blocks b ON s.BlockName = b.block_key
  LEFT JOIN cal c ON s.convertedDate = c.day_date
),
refreshed_mart AS (
  SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
         s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
         c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
         c.year, s.kccEng
  FROM refreshed_staged s
  LEFT JOIN blocks b ON s.BlockName = b.block_key
  LEFT JOIN cal c ON s.convertedDate = c.day_date
)
