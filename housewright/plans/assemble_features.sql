-- Indicator block then TF-IDF block per snapshot row, non-zero positions only.
WITH splits AS (
  SELECT row_id, house, CASE WHEN 5 * rk <= 3 * n THEN 'train' WHEN 5 * rk <= 4 * n THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT row_id, house,
               row_number() OVER (PARTITION BY house ORDER BY md5('247681768:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
               count(*) OVER (PARTITION BY house) AS n
        FROM training_snapshot)
), cells AS (
    SELECT row_id, 'loyalty_0' AS col, 0 AS col_order, loyalty_0 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_1' AS col, 1 AS col_order, loyalty_1 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_2' AS col, 2 AS col_order, loyalty_2 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_3' AS col, 3 AS col_order, loyalty_3 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'skills_1' AS col, 4 AS col_order, skills_1 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'skills_2' AS col, 5 AS col_order, skills_2 AS value FROM training_snapshot
), cats AS (
  SELECT DISTINCT c.col, c.col_order, c.value FROM cells c JOIN splits USING (row_id) WHERE splits.split = 'train'
), sizes AS (
  SELECT col, col_order, count(*) AS k FROM cats GROUP BY col, col_order
), offsets AS (
  SELECT col, coalesce(sum(k) OVER (ORDER BY col_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes
), categories AS (
  SELECT cats.col, cats.value, (offsets.off + row_number() OVER (PARTITION BY cats.col ORDER BY cats.value) - 1)::INTEGER AS idx
  FROM cats JOIN offsets USING (col)
), onehot AS (
  SELECT cells.row_id, cells.col, cells.value, categories.idx FROM cells JOIN categories USING (col, value)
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
), raw AS (
  SELECT c.row_id, v.term, v.idx, c.cnt * v.idf AS w FROM ngram_counts c JOIN vocab v ON c.ngram = v.term
), tfidf AS (
  SELECT row_id, term, idx, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM raw
), width AS (SELECT count(*) AS w FROM categories), vsize AS (SELECT count(*) AS v FROM vocab),
assembled AS (
  SELECT row_id, idx AS position, 1.0 AS value FROM onehot
  UNION ALL
  SELECT row_id, idx + (SELECT w FROM width) AS position, weight AS value FROM tfidf
)
SELECT row_id, position::INTEGER AS position, value, ((SELECT w FROM width) + (SELECT v FROM vsize))::INTEGER AS size
FROM assembled WHERE value <> 0
