SELECT feature, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3
FROM training_values GROUP BY feature
