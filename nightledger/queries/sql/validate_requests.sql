SELECT request_id, status, error_field FROM checked_requests
