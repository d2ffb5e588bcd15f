SELECT least(floor(probability * 10), 9)::INT AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(good_night) AS good_share
FROM backtest_predictions WHERE split = 'test' GROUP BY 1
