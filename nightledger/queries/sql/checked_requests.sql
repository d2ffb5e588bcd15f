SELECT * FROM field_verdicts(request_fields)
