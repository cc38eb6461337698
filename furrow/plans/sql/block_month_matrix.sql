SELECT blocks,
  count(*) FILTER (WHERE month = 1) AS m01, count(*) FILTER (WHERE month = 2) AS m02,
  count(*) FILTER (WHERE month = 3) AS m03, count(*) FILTER (WHERE month = 4) AS m04,
  count(*) FILTER (WHERE month = 5) AS m05, count(*) FILTER (WHERE month = 6) AS m06,
  count(*) FILTER (WHERE month = 7) AS m07, count(*) FILTER (WHERE month = 8) AS m08,
  count(*) FILTER (WHERE month = 9) AS m09, count(*) FILTER (WHERE month = 10) AS m10,
  count(*) FILTER (WHERE month = 11) AS m11, count(*) FILTER (WHERE month = 12) AS m12,
  count(*) AS total
FROM mart WHERE year = 2023 GROUP BY blocks
