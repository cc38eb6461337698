SELECT convertedDate, QueryType, count(*) AS tickets FROM api_staged GROUP BY ALL
