SELECT QueryType, CAST(rank AS INTEGER) AS rank, QueryText, tickets FROM (
  SELECT QueryType, QueryText, tickets,
         row_number() OVER (PARTITION BY QueryType ORDER BY tickets DESC, QueryText) AS rank
  FROM (SELECT QueryType, QueryText, count(*) AS tickets FROM staged
        WHERE QueryText IS NOT NULL AND QueryText <> '' GROUP BY ALL))
WHERE rank <= 10
