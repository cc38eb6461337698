SELECT workbook, Season, Sector, Category, Crop, QueryType, QueryText, KccAns, StateName,
       DistrictName, BlockName, CreatedOn
FROM ticket_rows
