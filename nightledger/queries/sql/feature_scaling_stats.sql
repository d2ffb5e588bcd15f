SELECT subject_id, feature, count(*) AS n_train, median(value) AS median, favg(value) AS mean,
       if(count(DISTINCT value) > 1 AND stddev_pop(value) > n_train * pow(2, -52) * abs(mean),
          stddev_pop(value), 1) AS scale
FROM training_values GROUP BY subject_id, feature
