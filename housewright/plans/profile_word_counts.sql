-- Every lower-cased dialogue word: occurrences and lines using it.
WITH w AS (
  SELECT line_id, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{Nd}]+')) AS word
  FROM script_lines WHERE sentence IS NOT NULL
)
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines FROM w GROUP BY word
