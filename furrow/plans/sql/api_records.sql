SELECT fetch_id, record_no, DistrictCd, Year, Month, Season, Sector, Category, Crop, QueryType,
       QueryText, KccAns, StateName, DistrictName, BlockName, CreatedOn
FROM fields
