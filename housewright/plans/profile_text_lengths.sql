-- Sentence length per film in code points, and mean words per sentence.
SELECT film, count(*)::BIGINT AS sentences, min(length(sentence))::INTEGER AS min_length,
       max(length(sentence))::INTEGER AS max_length, avg(length(sentence)) AS mean_length,
       quantile_cont(length(sentence), 0.5) AS median_length,
       avg(len(regexp_extract_all(sentence, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words,
       count(*) FILTER (WHERE length(sentence) = 0)::BIGINT AS empty
FROM script_lines
WHERE sentence IS NOT NULL
GROUP BY film
