SELECT DistrictName, CAST(year(convertedDate) AS INTEGER) AS year,
       CAST(month(convertedDate) AS INTEGER) AS month, count(*) AS tickets,
       count(*) FILTER (WHERE BlockName = '0') AS placeholder,
       count(*) FILTER (WHERE BlockName IS NULL OR BlockName = '') AS missing,
       (placeholder + missing) / tickets AS share
FROM staged GROUP BY 1, 2, 3
