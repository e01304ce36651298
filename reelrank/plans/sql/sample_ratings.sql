-- Key-hash sample of rating rows.
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ratings WHERE ('0x' || substr(md5(concat_ws(':', 'sample', user_id, movie_id)), 1, 8))::BIGINT / 4294967296.0 < 0.00255
