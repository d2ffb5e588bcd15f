SELECT * FROM answers(checked_requests)
