, requested AS (
  SELECT DISTINCT DistrictCd, '2024' AS Year, CAST(m AS VARCHAR) AS Month
  FROM district_codes, range(6, 13) r(m)),
tried AS (
  SELECT *, row_number() OVER (PARTITION BY DistrictCd, Year, Month
                               ORDER BY fetched_at, fetch_id) AS n
  FROM audited QUALIFY n <= 3),
first_good AS (
  SELECT DistrictCd, Year, Month, min(n) AS n FROM tried WHERE outcome = 'ok' GROUP BY ALL)
SELECT r.DistrictCd, r.Year, r.Month, CAST(coalesce(g.n, 3) AS INTEGER) AS requests,
       coalesce(t.outcome, 'timeout') AS outcome,
       CASE WHEN t.outcome = 'ok' THEN t.fetch_id END AS fetch_id,
       CASE WHEN t.outcome = 'ok' THEN CAST(coalesce(json_array_length(t.body, '$.data'), 0) AS BIGINT)
       END AS records
FROM requested r
LEFT JOIN first_good g USING (DistrictCd, Year, Month)
LEFT JOIN tried t ON t.DistrictCd = r.DistrictCd AND t.Year = r.Year AND t.Month = r.Month
                 AND t.n = coalesce(g.n, 3)
