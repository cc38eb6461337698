, requests AS (
  SELECT *, TRY_CAST(Year AS INTEGER) AS y, TRY_CAST(Month AS INTEGER) AS m
  FROM audited WHERE TRY_CAST(Month AS INTEGER) BETWEEN 1 AND 12
    AND TRY_CAST(Year AS INTEGER) BETWEEN 1 AND 9999),
ends AS (
  SELECT DistrictCd, d, CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS end_at,
         CAST(d + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS due_at
  FROM (SELECT DistrictCd, unnest(generate_series(
               CAST(min(make_date(y, m, 1)) AS TIMESTAMP),
               (SELECT max(fetched_at) FROM requests) AT TIME ZONE 'UTC',
               INTERVAL 1 MONTH)) AS d
        FROM requests GROUP BY DistrictCd)),
due AS (SELECT * FROM ends WHERE due_at <= (SELECT max(fetched_at) FROM requests))
SELECT e.DistrictCd, CAST(year(e.d) AS INTEGER) AS year, CAST(month(e.d) AS INTEGER) AS month,
       e.due_at, count_if(r.fetched_at < e.due_at) AS requests,
       arg_max(r.outcome, (r.fetched_at, r.fetch_id)) FILTER (r.fetched_at < e.due_at)
         AS last_outcome,
       min(r.fetched_at) FILTER (r.outcome = 'ok' AND r.fetched_at >= e.end_at) AS resolved_at
FROM due e LEFT JOIN requests r
  ON r.DistrictCd = e.DistrictCd AND r.y = year(e.d) AND r.m = month(e.d)
GROUP BY ALL
HAVING coalesce(resolved_at >= e.due_at, true)
