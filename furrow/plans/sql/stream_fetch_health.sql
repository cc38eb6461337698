SELECT DistrictCd, outcome, count(*) AS fetches, CAST(max(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at
FROM audited GROUP BY DistrictCd, outcome
