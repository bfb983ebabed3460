-- Eye and hair colour of labelled rows, inner-joined on name (k rows give k * k).
SELECT a.name AS Name_e, coalesce(a.eye_colour, 'unknown') AS eye_colour, coalesce(b.hair_colour, 'unknown') AS hair_colour
FROM characters a JOIN characters b ON a.name = b.name
WHERE a.house IS NOT NULL AND b.house IS NOT NULL
