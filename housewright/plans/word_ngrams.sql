-- Lower-cased word unigrams and bigrams of skills_0, counted per row.
WITH toks AS (
  SELECT row_id, regexp_extract_all(lower(skills_0), '[\p{L}\p{N}_]{2,}') AS t FROM training_snapshot
), grams AS (
  SELECT row_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram FROM toks
), ngram_counts AS (
  SELECT row_id, ngram, count(*)::INTEGER AS cnt FROM grams GROUP BY row_id, ngram
)
SELECT row_id, ngram, cnt AS count FROM ngram_counts
