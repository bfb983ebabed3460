-- One feature row per record of each request's earliest delivery whose payload is a JSON
-- array of objects with the twelve fields as strings.
WITH firsts AS (
  SELECT request_id, arg_min(struct_pack(received_at, payload), received_at).payload AS payload
  FROM score_requests GROUP BY request_id
), arrays AS (
  SELECT request_id, payload FROM firsts
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), elems AS (
  SELECT request_id, i AS record_index, json_extract(payload, '$[' || i || ']') AS e
  FROM (SELECT request_id, payload, unnest(range(json_array_length(payload)::BIGINT)) AS i FROM arrays)
), checked AS (
  SELECT *, json_type(e) = 'OBJECT'
        AND json_type(e, '$.Skills_0') = 'VARCHAR' AND json_type(e, '$.Skills_1') = 'VARCHAR'
        AND json_type(e, '$.Skills_2') = 'VARCHAR' AND json_type(e, '$.Job_0') = 'VARCHAR'
        AND json_type(e, '$.Job_1') = 'VARCHAR' AND json_type(e, '$.Job_2') = 'VARCHAR'
        AND json_type(e, '$.Loyalty_0') = 'VARCHAR' AND json_type(e, '$.Loyalty_1') = 'VARCHAR'
        AND json_type(e, '$.Loyalty_2') = 'VARCHAR' AND json_type(e, '$.Loyalty_3') = 'VARCHAR'
        AND json_type(e, '$.Blood_status') = 'VARCHAR' AND json_type(e, '$.Wand') = 'VARCHAR' AS ok
  FROM elems
), good AS (
  SELECT request_id FROM checked GROUP BY request_id HAVING bool_and(coalesce(ok, false))
)
SELECT c.request_id, c.record_index::INTEGER AS record_index,
       json_extract_string(e, '$.Skills_0') AS Skills_0, json_extract_string(e, '$.Skills_1') AS Skills_1,
       json_extract_string(e, '$.Skills_2') AS Skills_2, json_extract_string(e, '$.Job_0') AS Job_0,
       json_extract_string(e, '$.Job_1') AS Job_1, json_extract_string(e, '$.Job_2') AS Job_2,
       json_extract_string(e, '$.Loyalty_0') AS Loyalty_0, json_extract_string(e, '$.Loyalty_1') AS Loyalty_1,
       json_extract_string(e, '$.Loyalty_2') AS Loyalty_2, json_extract_string(e, '$.Loyalty_3') AS Loyalty_3,
       json_extract_string(e, '$.Blood_status') AS Blood_status, json_extract_string(e, '$.Wand') AS Wand
FROM checked c JOIN good USING (request_id)
