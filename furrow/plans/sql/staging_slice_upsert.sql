SELECT * FROM refreshed_staged
