SELECT StateName, year, count(*) AS tickets, count(DISTINCT DistrictName) AS districts,
       count(DISTINCT blocks) AS blocks,
       count(DISTINCT CASE WHEN Crops <> '' THEN Crops END) AS crops
FROM mart GROUP BY StateName, year
