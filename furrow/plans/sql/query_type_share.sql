SELECT DistrictName, QueryType, tickets,
       tickets / sum(tickets) OVER (PARTITION BY DistrictName) AS share
FROM (SELECT DistrictName, QueryType, count(*) AS tickets FROM mart GROUP BY ALL)
