SELECT * FROM store_bids
WHERE created_at > 1605974400 AND created_at < 1606060800
   OR updated_at > 1605974400 AND updated_at < 1606060800
