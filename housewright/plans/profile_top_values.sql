-- Ten most frequent non-null values of every roster column, with share of all rows.
WITH freq AS (
SELECT 'id' AS "column", id AS value, count(*) AS cnt FROM characters WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'name' AS "column", name AS value, count(*) AS cnt FROM characters WHERE name IS NOT NULL GROUP BY name
UNION ALL
SELECT 'gender' AS "column", gender AS value, count(*) AS cnt FROM characters WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'job' AS "column", job AS value, count(*) AS cnt FROM characters WHERE job IS NOT NULL GROUP BY job
UNION ALL
SELECT 'house' AS "column", house AS value, count(*) AS cnt FROM characters WHERE house IS NOT NULL GROUP BY house
UNION ALL
SELECT 'wand' AS "column", wand AS value, count(*) AS cnt FROM characters WHERE wand IS NOT NULL GROUP BY wand
UNION ALL
SELECT 'patronus' AS "column", patronus AS value, count(*) AS cnt FROM characters WHERE patronus IS NOT NULL GROUP BY patronus
UNION ALL
SELECT 'species' AS "column", species AS value, count(*) AS cnt FROM characters WHERE species IS NOT NULL GROUP BY species
UNION ALL
SELECT 'blood_status' AS "column", blood_status AS value, count(*) AS cnt FROM characters WHERE blood_status IS NOT NULL GROUP BY blood_status
UNION ALL
SELECT 'hair_colour' AS "column", hair_colour AS value, count(*) AS cnt FROM characters WHERE hair_colour IS NOT NULL GROUP BY hair_colour
UNION ALL
SELECT 'eye_colour' AS "column", eye_colour AS value, count(*) AS cnt FROM characters WHERE eye_colour IS NOT NULL GROUP BY eye_colour
UNION ALL
SELECT 'loyalty' AS "column", loyalty AS value, count(*) AS cnt FROM characters WHERE loyalty IS NOT NULL GROUP BY loyalty
UNION ALL
SELECT 'skills' AS "column", skills AS value, count(*) AS cnt FROM characters WHERE skills IS NOT NULL GROUP BY skills
UNION ALL
SELECT 'birth' AS "column", birth AS value, count(*) AS cnt FROM characters WHERE birth IS NOT NULL GROUP BY birth
UNION ALL
SELECT 'death' AS "column", death AS value, count(*) AS cnt FROM characters WHERE death IS NOT NULL GROUP BY death
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, value) AS rk FROM freq
)
SELECT "column", rk::INTEGER AS rank, value, cnt::BIGINT AS count,
       cnt / (SELECT count(*) FROM characters) AS share
FROM ranked
WHERE rk <= 10
