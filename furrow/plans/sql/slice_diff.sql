, both_names AS (
  SELECT DistrictCd || '/' || Year || '_' || Month || 'extracts.xlsx' AS workbook FROM good
  INTERSECT SELECT workbook FROM ticket_rows),
u AS (
  SELECT workbook, Season, Sector, Category, Crop, QueryType, QueryText, KccAns, StateName,
         DistrictName, BlockName, CreatedOn, 1 AS l, 0 AS r
  FROM ticket_rows WHERE workbook IN (SELECT workbook FROM both_names)
  UNION ALL
  SELECT f.workbook, f.Season, f.Sector, f.Category, f.Crop, f.QueryType, f.QueryText, f.KccAns,
         f.StateName, f.DistrictName, f.BlockName, f.CreatedOn, 0, 1
  FROM fields f JOIN good g ON f.fetch_id = g.fetch_id
  WHERE f.workbook IN (SELECT workbook FROM both_names)),
c AS (SELECT workbook, Season, Sector, Category, Crop, QueryType, QueryText, KccAns, StateName,
             DistrictName, BlockName, CreatedOn, sum(l) AS nl, sum(r) AS nr
      FROM u GROUP BY ALL)
SELECT workbook, CASE WHEN nl > nr THEN 'workbook_only' ELSE 'api_only' END AS side,
       Season, Sector, Category, Crop, QueryType, QueryText, KccAns, StateName, DistrictName,
       BlockName, CreatedOn, CAST(abs(nl - nr) AS BIGINT) AS copies
FROM c WHERE nl <> nr
