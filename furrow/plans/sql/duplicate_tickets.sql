SELECT workbook, Season, Sector, Category, Crop, QueryType, QueryText, KccAns, StateName,
       DistrictName, BlockName, CreatedOn, count(*) AS copies
FROM ticket_rows GROUP BY ALL HAVING count(*) > 1
