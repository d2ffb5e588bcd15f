SELECT subject_id, date, total / 60 AS sleep_total_min,
       if(deep + rem > 0, greatest(0, total - deep - rem), core) / 60 AS core_min,
       awake / 60 AS awake_min, inbed / 60 AS inbed_min,
       (total + awake + if(total > 0 AND inbed > 3 * total, 0, inbed)) / 60 AS time_in_bed_min
FROM covered_seconds
