SELECT t.Crops, CAST(t.rank AS INTEGER) AS rank, t.kcc, l.target_text AS kccEng, t.tickets FROM (
  SELECT Crops, kcc, tickets,
         row_number() OVER (PARTITION BY Crops ORDER BY tickets DESC, kcc) AS rank
  FROM (SELECT Crops, kcc, count(*) AS tickets FROM staged
        WHERE Crops IS NOT NULL AND Crops <> '' AND kcc IS NOT NULL AND kcc <> ''
        GROUP BY ALL)) t
LEFT JOIN lookup l ON t.kcc = l.source_key
WHERE t.rank <= 3
