, seen AS (
  SELECT trim(lower(f.BlockName), ' ') AS BlockName, f.fetch_id, a.fetched_at, a.DistrictCd
  FROM fields f JOIN audited a ON f.fetch_id = a.fetch_id),
fresh AS (
  SELECT * FROM seen
  WHERE BlockName IS NOT NULL AND BlockName NOT IN ('', '0')
    AND BlockName NOT IN (SELECT trim(lower(BlockName), ' ') FROM ticket_rows
                          WHERE BlockName IS NOT NULL))
SELECT BlockName, fetch_id AS first_fetch_id, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen, DistrictCd FROM (
  SELECT *, row_number() OVER (PARTITION BY BlockName ORDER BY fetched_at, fetch_id) AS r
  FROM fresh) WHERE r = 1
