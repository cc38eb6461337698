SELECT 'repeated_header' AS reason, count(*) FILTER (WHERE BlockName = 'BlockName') AS lines FROM block_points
UNION ALL SELECT 'null_key', count(*) FILTER (WHERE BlockName IS NULL) FROM block_points
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM blk_lines) - (SELECT count(*) FROM blocks)
