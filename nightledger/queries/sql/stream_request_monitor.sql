SELECT timezone('Europe/Prague', sent_at)::DATE AS date, count(*) AS n_deliveries,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (status = 'invalid_input') AS n_invalid,
       count(DISTINCT request_id) FILTER (status = 'out_of_range') AS n_out_of_range,
       count(DISTINCT request_id) FILTER (status = 'no_model') AS n_no_model,
       count(DISTINCT request_id) FILTER (prediction = 1) AS n_good,
       count(DISTINCT request_id) FILTER (prediction = 0) AS n_bad
FROM prediction_requests JOIN score_requests USING (request_id) GROUP BY 1
