-- Empty, constant, unique, high-cardinality and often-missing roster columns.
WITH s AS (
SELECT 'id' AS "column", count(*) AS n, count(*) - count(id) AS m, count(DISTINCT id) AS d FROM characters
UNION ALL
SELECT 'name' AS "column", count(*) AS n, count(*) - count(name) AS m, count(DISTINCT name) AS d FROM characters
UNION ALL
SELECT 'gender' AS "column", count(*) AS n, count(*) - count(gender) AS m, count(DISTINCT gender) AS d FROM characters
UNION ALL
SELECT 'job' AS "column", count(*) AS n, count(*) - count(job) AS m, count(DISTINCT job) AS d FROM characters
UNION ALL
SELECT 'house' AS "column", count(*) AS n, count(*) - count(house) AS m, count(DISTINCT house) AS d FROM characters
UNION ALL
SELECT 'wand' AS "column", count(*) AS n, count(*) - count(wand) AS m, count(DISTINCT wand) AS d FROM characters
UNION ALL
SELECT 'patronus' AS "column", count(*) AS n, count(*) - count(patronus) AS m, count(DISTINCT patronus) AS d FROM characters
UNION ALL
SELECT 'species' AS "column", count(*) AS n, count(*) - count(species) AS m, count(DISTINCT species) AS d FROM characters
UNION ALL
SELECT 'blood_status' AS "column", count(*) AS n, count(*) - count(blood_status) AS m, count(DISTINCT blood_status) AS d FROM characters
UNION ALL
SELECT 'hair_colour' AS "column", count(*) AS n, count(*) - count(hair_colour) AS m, count(DISTINCT hair_colour) AS d FROM characters
UNION ALL
SELECT 'eye_colour' AS "column", count(*) AS n, count(*) - count(eye_colour) AS m, count(DISTINCT eye_colour) AS d FROM characters
UNION ALL
SELECT 'loyalty' AS "column", count(*) AS n, count(*) - count(loyalty) AS m, count(DISTINCT loyalty) AS d FROM characters
UNION ALL
SELECT 'skills' AS "column", count(*) AS n, count(*) - count(skills) AS m, count(DISTINCT skills) AS d FROM characters
UNION ALL
SELECT 'birth' AS "column", count(*) AS n, count(*) - count(birth) AS m, count(DISTINCT birth) AS d FROM characters
UNION ALL
SELECT 'death' AS "column", count(*) AS n, count(*) - count(death) AS m, count(DISTINCT death) AS d FROM characters
)
SELECT "column", 'empty' AS alert, m / n AS value FROM s WHERE m = n
UNION ALL SELECT "column", 'constant', d::DOUBLE FROM s WHERE d = 1
UNION ALL SELECT "column", 'unique', d::DOUBLE FROM s WHERE d = n - m AND d > 1
UNION ALL SELECT "column", 'high_cardinality', d::DOUBLE FROM s WHERE d > 50 AND NOT (d = n - m AND d > 1)
UNION ALL SELECT "column", 'missing', m / n FROM s WHERE m / n >= 0.2
