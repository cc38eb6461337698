SELECT kcc, count(*) AS tickets FROM cleaned
WHERE src = 'wb' AND kcc IS NOT NULL AND kcc <> '' AND kcc NOT IN (SELECT source_key FROM lookup)
GROUP BY kcc
