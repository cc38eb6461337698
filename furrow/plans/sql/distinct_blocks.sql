SELECT DISTINCT regexp_replace(BlockName, '^\s+|\s+$', '', 'g') AS BlockName FROM ticket_rows
WHERE regexp_replace(BlockName, '^\s+|\s+$', '', 'g') NOT IN ('', '0')
