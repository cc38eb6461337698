SELECT BlockName, CAST(convertedDate AS TIMESTAMP) + to_hours(createdHour) AS window_start,
       count(*) AS tickets
FROM api_staged WHERE convertedDate IS NOT NULL AND createdHour IS NOT NULL
GROUP BY ALL
