-- Per roster column: missing, exact distinct count and inferred kind.
SELECT 'id' AS "column", 1 AS position, (count(*) - count(id))::BIGINT AS missing,
  count(DISTINCT id)::BIGINT AS "distinct",
  CASE WHEN count(id) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(id, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT id) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'name' AS "column", 2 AS position, (count(*) - count(name))::BIGINT AS missing,
  count(DISTINCT name)::BIGINT AS "distinct",
  CASE WHEN count(name) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(name, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT name) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'gender' AS "column", 3 AS position, (count(*) - count(gender))::BIGINT AS missing,
  count(DISTINCT gender)::BIGINT AS "distinct",
  CASE WHEN count(gender) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(gender, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT gender) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'job' AS "column", 4 AS position, (count(*) - count(job))::BIGINT AS missing,
  count(DISTINCT job)::BIGINT AS "distinct",
  CASE WHEN count(job) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(job, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT job) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'house' AS "column", 5 AS position, (count(*) - count(house))::BIGINT AS missing,
  count(DISTINCT house)::BIGINT AS "distinct",
  CASE WHEN count(house) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(house, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT house) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'wand' AS "column", 6 AS position, (count(*) - count(wand))::BIGINT AS missing,
  count(DISTINCT wand)::BIGINT AS "distinct",
  CASE WHEN count(wand) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(wand, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT wand) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'patronus' AS "column", 7 AS position, (count(*) - count(patronus))::BIGINT AS missing,
  count(DISTINCT patronus)::BIGINT AS "distinct",
  CASE WHEN count(patronus) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(patronus, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT patronus) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'species' AS "column", 8 AS position, (count(*) - count(species))::BIGINT AS missing,
  count(DISTINCT species)::BIGINT AS "distinct",
  CASE WHEN count(species) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(species, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT species) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'blood_status' AS "column", 9 AS position, (count(*) - count(blood_status))::BIGINT AS missing,
  count(DISTINCT blood_status)::BIGINT AS "distinct",
  CASE WHEN count(blood_status) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(blood_status, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT blood_status) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'hair_colour' AS "column", 10 AS position, (count(*) - count(hair_colour))::BIGINT AS missing,
  count(DISTINCT hair_colour)::BIGINT AS "distinct",
  CASE WHEN count(hair_colour) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(hair_colour, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT hair_colour) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'eye_colour' AS "column", 11 AS position, (count(*) - count(eye_colour))::BIGINT AS missing,
  count(DISTINCT eye_colour)::BIGINT AS "distinct",
  CASE WHEN count(eye_colour) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(eye_colour, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT eye_colour) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'loyalty' AS "column", 12 AS position, (count(*) - count(loyalty))::BIGINT AS missing,
  count(DISTINCT loyalty)::BIGINT AS "distinct",
  CASE WHEN count(loyalty) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(loyalty, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT loyalty) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'skills' AS "column", 13 AS position, (count(*) - count(skills))::BIGINT AS missing,
  count(DISTINCT skills)::BIGINT AS "distinct",
  CASE WHEN count(skills) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(skills, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT skills) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'birth' AS "column", 14 AS position, (count(*) - count(birth))::BIGINT AS missing,
  count(DISTINCT birth)::BIGINT AS "distinct",
  CASE WHEN count(birth) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(birth, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT birth) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
UNION ALL
SELECT 'death' AS "column", 15 AS position, (count(*) - count(death))::BIGINT AS missing,
  count(DISTINCT death)::BIGINT AS "distinct",
  CASE WHEN count(death) = 0 THEN 'empty'
       WHEN coalesce(bool_and(regexp_matches(death, '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')), true) THEN 'numeric'
       WHEN count(DISTINCT death) <= 50 THEN 'categorical' ELSE 'text' END AS kind
FROM characters
