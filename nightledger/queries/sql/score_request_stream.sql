SELECT * FROM score_requests
