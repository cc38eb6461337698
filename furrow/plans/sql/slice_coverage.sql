, grid AS (SELECT d.DistrictCd, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
           FROM district_codes d, range(2021, 2025) a(y), range(1, 13) b(m)),
wb AS (SELECT workbook, count(*) AS n FROM ticket_rows GROUP BY workbook)
SELECT g.DistrictCd, g.year, g.month, coalesce(wb.n, 0) AS workbook_rows,
       CASE WHEN gd.fetch_id IS NOT NULL THEN CAST(coalesce(json_array_length(gd.body, '$.data'), 0) AS BIGINT) END AS api_records,
       CASE WHEN coalesce(wb.n, 0) > 0 AND gd.fetch_id IS NOT NULL THEN 'both'
            WHEN coalesce(wb.n, 0) > 0 THEN 'workbook'
            WHEN gd.fetch_id IS NOT NULL THEN 'api' ELSE 'missing' END AS source
FROM grid g
LEFT JOIN wb ON wb.workbook = g.DistrictCd || '/' || g.year || '_' || g.month || 'extracts.xlsx'
LEFT JOIN good gd ON gd.DistrictCd = g.DistrictCd AND TRY_CAST(gd.Year AS INTEGER) = g.year
  AND TRY_CAST(gd.Month AS INTEGER) = g.month
