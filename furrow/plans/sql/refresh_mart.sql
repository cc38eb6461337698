SELECT * FROM refreshed_mart
