WITH {valid_observations}
SELECT seq, batch_id, source, request_city, fetched_at, record, reason FROM checked WHERE reason IS NOT NULL
