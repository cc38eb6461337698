SELECT t.DistrictCd, t.StateName, t.DistrictName, count(*) AS tickets
FROM (SELECT split_part(workbook, '/', 1) AS DistrictCd,
             trim(lower(StateName), ' ') AS StateName,
             trim(lower(DistrictName), ' ') AS DistrictName FROM ticket_rows) t
LEFT JOIN district_codes d ON t.DistrictCd = d.DistrictCd
WHERE d.DistrictCd IS NULL OR t.StateName IS NULL OR t.DistrictName IS NULL
   OR t.StateName <> lower(d.StateName) OR t.DistrictName <> lower(d.DistrictName)
GROUP BY ALL
