SELECT category, count(*) AS tickets, min(_raw_created) AS example FROM (
  SELECT _raw_created,
         CASE WHEN _raw_created IS NULL THEN 'null'
              WHEN createdTime IS NULL THEN 'no_time'
              WHEN convertedDate IS NULL THEN 'bad_date'
              WHEN createdHour IS NULL THEN 'bad_hour' ELSE 'ok' END AS category
  FROM cleaned WHERE src = 'wb')
GROUP BY category
