SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM weather_data
