SELECT subject_id, count(*) AS n_test,
       count(*) FILTER (prediction = 1 AND good_night = 1) AS tp,
       count(*) FILTER (prediction = 1 AND good_night = 0) AS fp,
       count(*) FILTER (prediction = 0 AND good_night = 1) AS fn,
       count(*) FILTER (prediction = 0 AND good_night = 0) AS tn,
       avg((prediction = good_night)::INT) AS accuracy,
       list_avg([avg(prediction) FILTER (good_night = 1),
                 avg(1 - prediction) FILTER (good_night = 0)]) AS balanced_accuracy,
       greatest(avg(good_night), 1 - avg(good_night)) AS baseline
FROM backtest_predictions WHERE split = 'test' GROUP BY subject_id
