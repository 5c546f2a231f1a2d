SELECT * FROM store_bids WHERE created_at < 1605974400
