SELECT s.Sector, s.Category, s.Crops, s.QueryType, s.QueryText, s.StateName,
       s.DistrictName, b.blocks, b.latitude, b.longitude, s.convertedDate,
       c.day, c.month, c.MonthName, c.quarter, c.weekName, c.weekday AS weekDay,
       c.year, s.kccEng
FROM staged s
LEFT JOIN blocks b ON s.BlockName = b.block_key
LEFT JOIN cal c ON s.convertedDate = c.day_date
WHERE s.createdTime IS NOT NULL AND s.BlockName IS NOT NULL AND s.Crops IS NOT NULL
