WITH shifted_nights AS (
    SELECT a.* REPLACE (h.hr_night_avg AS hr_night_avg)
    FROM assemble_days a LEFT JOIN night_heart_rate_by_sleep_date h USING (subject_id, date)
)
SELECT subject_id, date,
       CASE WHEN s.month IS NULL THEN 'calendar' WHEN c.month IS NULL THEN 'sleep_date'
            ELSE 'both' END AS kept_in,
       c.hr_night_avg AS calendar_hr, s.hr_night_avg AS shifted_hr,
       c.sleep_score AS calendar_score, s.sleep_score AS shifted_score,
       s.sleep_score - c.sleep_score AS score_change
FROM build_daily_table c FULL JOIN cleaned_days(shifted_nights) s USING (subject_id, date)
