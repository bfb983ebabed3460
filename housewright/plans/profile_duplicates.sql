-- Roster rows that occur more than once, with their copies.
SELECT id, name, gender, job, house, wand, patronus, species, blood_status, hair_colour, eye_colour, loyalty, skills, birth, death, count(*)::BIGINT AS copies
FROM characters
GROUP BY ALL
HAVING count(*) > 1
