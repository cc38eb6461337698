, w AS (SELECT workbook,
          (year(convertedDate) * 12 + month(convertedDate))
          - (TRY_CAST(regexp_extract(workbook, '^[^/]*/([0-9]{4})_([0-9]{1,2})extracts\.xlsx$', 1) AS INTEGER) * 12
             + TRY_CAST(regexp_extract(workbook, '^[^/]*/([0-9]{4})_([0-9]{1,2})extracts\.xlsx$', 2) AS INTEGER)) AS d
        FROM staged WHERE convertedDate IS NOT NULL)
SELECT workbook, count(*) FILTER (WHERE d = 0) AS same, count(*) FILTER (WHERE d < 0) AS earlier,
       count(*) FILTER (WHERE d > 0) AS later
FROM w GROUP BY workbook HAVING earlier + later > 0
