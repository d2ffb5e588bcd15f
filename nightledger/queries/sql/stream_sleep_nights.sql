SELECT * FROM sleep_nights
