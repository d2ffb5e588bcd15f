-- One row per row of $rows and feature.
SELECT *, unnest(range(1, 15)) AS feature_no,
       unnest(['prev1_hr', 'prev2_hr', 'prev3_hr', 'prev4_hr', 'prev5_hr', 'prev6_hr', 'prev7_hr',
               'rolling7_hr', 'rolling3_hr', 'dow_sin', 'dow_cos', 'is_weekend', 'steps_today',
               'kcal_today']) AS feature,
       unnest([prev1_hr, prev2_hr, prev3_hr, prev4_hr, prev5_hr, prev6_hr, prev7_hr,
               rolling7_hr, rolling3_hr, dow_sin, dow_cos, is_weekend, steps_today,
               kcal_today]) AS value
FROM $rows
