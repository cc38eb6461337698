, asked AS (
  SELECT Crops, QueryText,
         nullif(regexp_replace(kcc, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS answer
  FROM staged WHERE Crops <> '' AND QueryText <> ''),
texts AS (
  SELECT Crops, QueryText, count(*) FILTER (answer IS NULL) AS tickets, count(answer) AS given,
         list_distinct(regexp_extract_all(QueryText, '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM asked GROUP BY Crops, QueryText),
answers AS (
  SELECT Crops, QueryText, answer FROM asked WHERE answer IS NOT NULL
  GROUP BY Crops, QueryText, answer
  QUALIFY row_number() OVER (PARTITION BY Crops, QueryText ORDER BY count(*) DESC, answer) = 1),
pairs AS (
  SELECT a.Crops, a.QueryText, b.QueryText AS match_text, b.given,
         len(list_intersect(a.words, b.words)) AS both_have,
         len(a.words) + len(b.words) AS all_words
  FROM texts a JOIN texts b ON a.Crops = b.Crops AND a.tickets > 0 AND b.given > 0),
best AS (
  SELECT Crops, QueryText, match_text,
         CAST(both_have AS DOUBLE) / (all_words - both_have) AS similarity
  FROM pairs WHERE both_have > 0
  QUALIFY row_number() OVER (PARTITION BY Crops, QueryText
                             ORDER BY similarity DESC, given DESC, match_text) = 1)
SELECT t.Crops, t.QueryText, t.tickets, b.match_text,
       coalesce(b.similarity, 0.0::DOUBLE) AS similarity, a.answer AS suggestion
FROM texts t LEFT JOIN best b ON t.Crops = b.Crops AND t.QueryText = b.QueryText
LEFT JOIN answers a ON b.Crops = a.Crops AND b.match_text = a.QueryText
WHERE t.tickets > 0
