-- The rows of $days that remain after pruning runs without heart rate.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date) AS row_no,
           row_no - row_number() OVER (
               PARTITION BY subject_id, hr_night_avg IS NULL ORDER BY date) AS island,
           count(*) OVER (PARTITION BY subject_id) - 1500 AS budget
    FROM $days
),
run AS (
    SELECT subject_id, min(row_no) AS first_row, count(*) AS length, min(budget) AS budget
    FROM numbered WHERE hr_night_avg IS NULL GROUP BY subject_id, island
),
cut AS (
    SELECT subject_id,
           greatest(0, least(length, budget + length - sum(length) OVER (
               PARTITION BY subject_id ORDER BY length DESC, first_row)))::BIGINT AS n_cut,
           first_row + (length - n_cut) // 2 AS cut_from
    FROM run
)
SELECT * EXCLUDE (row_no, island, budget)
FROM numbered
ANTI JOIN (SELECT subject_id, unnest(range(cut_from, cut_from + n_cut)) AS row_no FROM cut)
USING (subject_id, row_no)
