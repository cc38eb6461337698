SELECT fetch_id, url, status,
       CASE WHEN outcome = 'ok' THEN json_extract_string(body, '$.Response') END AS response
FROM audited
