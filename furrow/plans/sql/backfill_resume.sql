SELECT f.workbook, f.Season, f.Sector, f.Category, f.Crop, f.QueryType, f.QueryText, f.KccAns,
       f.StateName, f.DistrictName, f.BlockName, f.CreatedOn
FROM fields f JOIN backfill_good g ON f.fetch_id = g.fetch_id
WHERE f.workbook NOT IN (SELECT workbook FROM ticket_rows)
