SELECT DISTINCT * FROM scoring_requests
