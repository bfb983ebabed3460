-- Names that cannot key labelled rows: null, or held by different rows.
WITH copies AS (
  SELECT id, name, gender, job, house, wand, patronus, species, blood_status,
         hair_colour, eye_colour, loyalty, skills, birth, death, count(*) AS n
  FROM characters
  WHERE house IS NOT NULL
  GROUP BY ALL
)
SELECT name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM copies
GROUP BY name
HAVING name IS NULL OR count(*) > 1
