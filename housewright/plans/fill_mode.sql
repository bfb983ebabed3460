-- Roster with nulls of six categorical columns filled by the column's mode (ties: smallest).
SELECT
  id,
  name,
  coalesce(gender, (SELECT gender FROM characters WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)) AS gender,
  job,
  house,
  coalesce(wand, (SELECT wand FROM characters WHERE wand IS NOT NULL GROUP BY wand ORDER BY count(*) DESC, wand LIMIT 1)) AS wand,
  patronus,
  coalesce(species, (SELECT species FROM characters WHERE species IS NOT NULL GROUP BY species ORDER BY count(*) DESC, species LIMIT 1)) AS species,
  coalesce(blood_status, (SELECT blood_status FROM characters WHERE blood_status IS NOT NULL GROUP BY blood_status ORDER BY count(*) DESC, blood_status LIMIT 1)) AS blood_status,
  coalesce(hair_colour, (SELECT hair_colour FROM characters WHERE hair_colour IS NOT NULL GROUP BY hair_colour ORDER BY count(*) DESC, hair_colour LIMIT 1)) AS hair_colour,
  coalesce(eye_colour, (SELECT eye_colour FROM characters WHERE eye_colour IS NOT NULL GROUP BY eye_colour ORDER BY count(*) DESC, eye_colour LIMIT 1)) AS eye_colour,
  loyalty,
  skills,
  birth,
  death
FROM characters
