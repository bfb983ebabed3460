-- Words used relatively more often by a house's speakers than by all others, with their chi-square statistic.
WITH h AS (
  SELECT name, min(house) AS house FROM characters
  WHERE house IS NOT NULL AND name IS NOT NULL GROUP BY name HAVING count(DISTINCT house) = 1
), w AS (
  SELECT h.house, unnest(regexp_extract_all(lower(s.sentence), '[\p{L}\p{Nd}]+')) AS word
  FROM script_lines s JOIN h ON s.speaker = h.name
), n AS (
  SELECT house, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) - count(*) AS b,
    sum(count(*)) OVER (PARTITION BY house) - count(*) AS c, sum(count(*)) OVER () AS t
  FROM w GROUP BY house, word
), x AS (SELECT *, t - a - b - c AS d FROM n)
SELECT house, word, a::BIGINT AS in_house, b::BIGINT AS elsewhere,
  t::DOUBLE * (a * d - b * c)::DOUBLE ** 2 / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) AS score
FROM x WHERE a * d > b * c
