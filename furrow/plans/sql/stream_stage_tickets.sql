SELECT * FROM api_staged
