SELECT * FROM night_heart_rate
