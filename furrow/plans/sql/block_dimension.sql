SELECT block_key, blocks, latitude, longitude FROM blocks
