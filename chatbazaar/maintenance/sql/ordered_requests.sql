-- Every request with its place in time order among those of its kind.
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY received_at, request_id) AS step
FROM api_requests
