SELECT StateName, DistrictName, year, month, count(*) AS tickets,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS placed
FROM mart GROUP BY StateName, DistrictName, year, month
