SELECT source_key, target_text, CAST(stored_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS stored_at
FROM lookup
