-- Requests and records per sending hour and model, by each request's earliest delivery,
-- counting requests that arrived at most 24 hours after their hour ended.
WITH firsts AS (
  SELECT request_id, arg_min(struct_pack(sent_at, received_at, model_name, payload), received_at) AS f
  FROM score_requests GROUP BY request_id
), d AS (
  SELECT date_trunc('hour', f.sent_at) AS window_start, f.received_at AS received_at, f.model_name AS model_name,
         f.payload AS payload
  FROM firsts
), counted AS (
  SELECT * FROM d WHERE received_at <= window_start + INTERVAL 25 HOURS
), sized AS (
  SELECT window_start, model_name,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(range(json_array_length(payload)::BIGINT),
                                lambda i: json_type(payload, '$[' || i || ']') = 'OBJECT')), true)
              THEN json_array_length(payload) ELSE 0 END AS n
  FROM counted
)
SELECT window_start, model_name, count(*)::BIGINT AS requests, sum(n)::BIGINT AS records
FROM sized GROUP BY window_start, model_name
