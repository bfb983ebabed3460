-- Capped n-gram vocabulary of skills_0 on train rows, with document frequencies and idf.
WITH splits AS (
  SELECT row_id, house, CASE WHEN 5 * rk <= 3 * n THEN 'train' WHEN 5 * rk <= 4 * n THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT row_id, house,
               row_number() OVER (PARTITION BY house ORDER BY md5('247681768:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
               count(*) OVER (PARTITION BY house) AS n
        FROM training_snapshot)
), toks AS (
  SELECT row_id, regexp_extract_all(lower(skills_0), '[\p{L}\p{N}_]{2,}') AS t FROM training_snapshot
), grams AS (
  SELECT row_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram FROM toks
), ngram_counts AS (
  SELECT row_id, ngram, count(*)::INTEGER AS cnt FROM grams GROUP BY row_id, ngram
), m AS (SELECT count(*) AS m FROM splits WHERE split = 'train'),
kept AS (
  SELECT ngram AS term, sum(cnt) AS total_count, count(*) AS doc_freq
  FROM ngram_counts JOIN splits USING (row_id) WHERE split = 'train'
  GROUP BY ngram ORDER BY total_count DESC, ngram LIMIT 1024
), vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx, total_count::BIGINT AS total_count,
         doc_freq::BIGINT AS doc_freq, ln((1 + m.m) / (1 + doc_freq)) + 1 AS idf
  FROM kept CROSS JOIN m
)
SELECT term, idx AS index, total_count, doc_freq, idf FROM vocab
