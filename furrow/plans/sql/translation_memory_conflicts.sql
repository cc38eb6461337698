, k AS (SELECT trim(source_text, ' ') AS source_key, target_text, stored_at
        FROM translation_memory WHERE target_text IS NOT NULL),
st AS (SELECT source_key, count(DISTINCT target_text) AS versions, min(stored_at) AS first_stored,
              max(stored_at) AS last_stored FROM k GROUP BY source_key HAVING count(DISTINCT target_text) > 1)
SELECT st.source_key, st.versions,
       CAST(st.first_stored AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_stored,
       CAST(st.last_stored AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_stored,
       l.target_text AS current_target
FROM st LEFT JOIN lookup l ON st.source_key = l.source_key
