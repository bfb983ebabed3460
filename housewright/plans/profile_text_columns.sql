-- Length and word statistics of every roster column's non-null values.
SELECT * FROM (SELECT 'id' AS "column", 1 AS position, count(*)::BIGINT AS "values",
  min(length(id))::INTEGER AS min_length, max(length(id))::INTEGER AS max_length, avg(length(id)) AS mean_length,
  avg(len(regexp_extract_all(id, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(id) = 0)::BIGINT AS empty
FROM characters WHERE id IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'name' AS "column", 2 AS position, count(*)::BIGINT AS "values",
  min(length(name))::INTEGER AS min_length, max(length(name))::INTEGER AS max_length, avg(length(name)) AS mean_length,
  avg(len(regexp_extract_all(name, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(name) = 0)::BIGINT AS empty
FROM characters WHERE name IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'gender' AS "column", 3 AS position, count(*)::BIGINT AS "values",
  min(length(gender))::INTEGER AS min_length, max(length(gender))::INTEGER AS max_length, avg(length(gender)) AS mean_length,
  avg(len(regexp_extract_all(gender, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(gender) = 0)::BIGINT AS empty
FROM characters WHERE gender IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'job' AS "column", 4 AS position, count(*)::BIGINT AS "values",
  min(length(job))::INTEGER AS min_length, max(length(job))::INTEGER AS max_length, avg(length(job)) AS mean_length,
  avg(len(regexp_extract_all(job, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(job) = 0)::BIGINT AS empty
FROM characters WHERE job IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'house' AS "column", 5 AS position, count(*)::BIGINT AS "values",
  min(length(house))::INTEGER AS min_length, max(length(house))::INTEGER AS max_length, avg(length(house)) AS mean_length,
  avg(len(regexp_extract_all(house, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(house) = 0)::BIGINT AS empty
FROM characters WHERE house IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'wand' AS "column", 6 AS position, count(*)::BIGINT AS "values",
  min(length(wand))::INTEGER AS min_length, max(length(wand))::INTEGER AS max_length, avg(length(wand)) AS mean_length,
  avg(len(regexp_extract_all(wand, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(wand) = 0)::BIGINT AS empty
FROM characters WHERE wand IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'patronus' AS "column", 7 AS position, count(*)::BIGINT AS "values",
  min(length(patronus))::INTEGER AS min_length, max(length(patronus))::INTEGER AS max_length, avg(length(patronus)) AS mean_length,
  avg(len(regexp_extract_all(patronus, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(patronus) = 0)::BIGINT AS empty
FROM characters WHERE patronus IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'species' AS "column", 8 AS position, count(*)::BIGINT AS "values",
  min(length(species))::INTEGER AS min_length, max(length(species))::INTEGER AS max_length, avg(length(species)) AS mean_length,
  avg(len(regexp_extract_all(species, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(species) = 0)::BIGINT AS empty
FROM characters WHERE species IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'blood_status' AS "column", 9 AS position, count(*)::BIGINT AS "values",
  min(length(blood_status))::INTEGER AS min_length, max(length(blood_status))::INTEGER AS max_length, avg(length(blood_status)) AS mean_length,
  avg(len(regexp_extract_all(blood_status, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(blood_status) = 0)::BIGINT AS empty
FROM characters WHERE blood_status IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'hair_colour' AS "column", 10 AS position, count(*)::BIGINT AS "values",
  min(length(hair_colour))::INTEGER AS min_length, max(length(hair_colour))::INTEGER AS max_length, avg(length(hair_colour)) AS mean_length,
  avg(len(regexp_extract_all(hair_colour, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(hair_colour) = 0)::BIGINT AS empty
FROM characters WHERE hair_colour IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'eye_colour' AS "column", 11 AS position, count(*)::BIGINT AS "values",
  min(length(eye_colour))::INTEGER AS min_length, max(length(eye_colour))::INTEGER AS max_length, avg(length(eye_colour)) AS mean_length,
  avg(len(regexp_extract_all(eye_colour, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(eye_colour) = 0)::BIGINT AS empty
FROM characters WHERE eye_colour IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'loyalty' AS "column", 12 AS position, count(*)::BIGINT AS "values",
  min(length(loyalty))::INTEGER AS min_length, max(length(loyalty))::INTEGER AS max_length, avg(length(loyalty)) AS mean_length,
  avg(len(regexp_extract_all(loyalty, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(loyalty) = 0)::BIGINT AS empty
FROM characters WHERE loyalty IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'skills' AS "column", 13 AS position, count(*)::BIGINT AS "values",
  min(length(skills))::INTEGER AS min_length, max(length(skills))::INTEGER AS max_length, avg(length(skills)) AS mean_length,
  avg(len(regexp_extract_all(skills, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(skills) = 0)::BIGINT AS empty
FROM characters WHERE skills IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'birth' AS "column", 14 AS position, count(*)::BIGINT AS "values",
  min(length(birth))::INTEGER AS min_length, max(length(birth))::INTEGER AS max_length, avg(length(birth)) AS mean_length,
  avg(len(regexp_extract_all(birth, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(birth) = 0)::BIGINT AS empty
FROM characters WHERE birth IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'death' AS "column", 15 AS position, count(*)::BIGINT AS "values",
  min(length(death))::INTEGER AS min_length, max(length(death))::INTEGER AS max_length, avg(length(death)) AS mean_length,
  avg(len(regexp_extract_all(death, '[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS mean_words, count(*) FILTER (WHERE length(death) = 0)::BIGINT AS empty
FROM characters WHERE death IS NOT NULL)
