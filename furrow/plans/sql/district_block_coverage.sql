SELECT s.DistrictName, count(*) AS tickets,
       count(DISTINCT CASE WHEN s.BlockName IS NOT NULL AND s.BlockName NOT IN ('', '0')
                           THEN s.BlockName END) AS blocks,
       count(DISTINCT CASE WHEN s.BlockName IS NOT NULL AND s.BlockName NOT IN ('', '0')
                            AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
                           THEN s.BlockName END) AS placed_blocks,
       count(*) FILTER (WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL) AS placed_tickets,
       placed_tickets / count(*) AS placed_share
FROM staged s LEFT JOIN blocks b ON s.BlockName = b.block_key
GROUP BY s.DistrictName
