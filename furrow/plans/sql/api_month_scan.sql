SELECT f.workbook, f.Season, f.Sector, f.Category, f.Crop, f.QueryType, f.QueryText, f.KccAns,
       f.StateName, f.DistrictName, f.BlockName, f.CreatedOn
FROM fields f JOIN good g ON f.fetch_id = g.fetch_id
WHERE g.DistrictCd = '0101' AND g.Year = '2024' AND g.Month = '6'
