-- Requests whose earliest delivery's payload cannot be scored, with the reason.
WITH firsts AS (
  SELECT request_id, arg_min(struct_pack(client_id, received_at, payload), received_at) AS f
  FROM score_requests GROUP BY request_id
), d AS (
  SELECT request_id, f.client_id AS client_id, f.received_at AS first_received_at, f.payload AS payload FROM firsts
), judged AS (
  SELECT request_id, client_id, first_received_at,
    CASE WHEN payload IS NULL THEN 'null'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
         WHEN NOT coalesce(list_bool_and(list_transform(range(json_array_length(payload)::BIGINT), lambda i:
              coalesce(json_type(payload, '$[' || i || ']') = 'OBJECT'
                AND json_type(payload, '$[' || i || '].Skills_0') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Skills_1') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Skills_2') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Job_0') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Job_1') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Job_2') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Loyalty_0') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Loyalty_1') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Loyalty_2') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Loyalty_3') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Blood_status') = 'VARCHAR'
                AND json_type(payload, '$[' || i || '].Wand') = 'VARCHAR', false))), true)
         THEN 'bad_record' END AS reason
  FROM d
)
SELECT request_id, client_id, reason, first_received_at FROM judged WHERE reason IS NOT NULL
