-- Appearance rows of labelled roster rows, one per name without key conflicts.
WITH rows AS (
  SELECT DISTINCT
    name AS Name_e,
    coalesce(eye_colour, 'unknown') AS eye_colour,
    coalesce(hair_colour, 'unknown') AS hair_colour
  FROM characters
  WHERE house IS NOT NULL AND name IS NOT NULL
), keys AS (
  SELECT Name_e FROM rows GROUP BY Name_e HAVING count(*) = 1
)
SELECT rows.* FROM rows JOIN keys USING (Name_e)
