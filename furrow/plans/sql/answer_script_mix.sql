SELECT CAST(year(convertedDate) AS INTEGER) AS year, CAST(month(convertedDate) AS INTEGER) AS month,
       CASE WHEN regexp_matches(kcc, '[\x{0C00}-\x{0C7F}]') THEN 'telugu'
            WHEN regexp_matches(kcc, '^[\x00-\x7F]*$') THEN 'latin' ELSE 'other' END AS script,
       count(*) AS tickets, count(DISTINCT kcc) AS distinct_texts
FROM staged WHERE kcc IS NOT NULL AND kcc <> '' GROUP BY 1, 2, 3
