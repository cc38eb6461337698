, days AS (
  SELECT kcc, convertedDate, kccEng AS current, count(*) AS n,
         CAST(convertedDate + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_end
  FROM staged WHERE convertedDate IS NOT NULL AND kcc <> '' GROUP BY ALL),
shown AS (
  SELECT d.*, (SELECT arg_min(m.target_text, (-epoch_us(m.stored_at), m.target_text))
               FROM translation_memory m
               WHERE trim(m.source_text, ' ') = d.kcc AND m.target_text IS NOT NULL
                 AND m.stored_at < d.day_end) AS shown
  FROM days d)
SELECT kcc, shown, current, CAST(sum(n) AS BIGINT) AS tickets,
       min(convertedDate) AS first_day, max(convertedDate) AS last_day
FROM shown WHERE shown IS DISTINCT FROM current GROUP BY kcc, shown, current
