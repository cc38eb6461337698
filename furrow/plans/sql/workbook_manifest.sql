SELECT DistrictCd || '/' || Year || '_' || Month || 'extracts.xlsx' AS workbook,
       CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) AS "rows"
FROM good
WHERE DistrictCd IN (SELECT DistrictCd FROM district_codes)
  AND Year = '2024' AND Month IN ('6', '7', '8', '9', '10', '11', '12')
