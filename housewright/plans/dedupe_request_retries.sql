-- Each scoring request once, as its earliest delivery, with its delivery count.
WITH firsts AS (
  SELECT request_id,
         arg_min(struct_pack(sent_at, received_at, client_id, model_name, payload), received_at) AS f,
         count(*)::BIGINT AS deliveries
  FROM score_requests
  GROUP BY request_id
)
SELECT request_id, f.sent_at AS sent_at, f.received_at AS received_at, f.client_id AS client_id,
       f.model_name AS model_name, f.payload AS payload, deliveries
FROM firsts
