SELECT * FROM staged WHERE createdTime IS NULL OR BlockName IS NULL OR Crops IS NULL
