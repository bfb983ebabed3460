-- Full feature rows of labelled roster rows, one per name without key conflicts.
WITH rows AS (
  SELECT DISTINCT
    coalesce(string_split(skills, '|')[1], 'unknown') AS Skills_0,
    coalesce(string_split(skills, '|')[2], 'unknown') AS Skills_1,
    coalesce(string_split(skills, '|')[3], 'unknown') AS Skills_2,
    coalesce(string_split(job, '|')[1], 'unknown') AS Job_0,
    coalesce(string_split(job, '|')[2], 'unknown') AS Job_1,
    coalesce(string_split(job, '|')[3], 'unknown') AS Job_2,
    coalesce(string_split(loyalty, '|')[1], 'unknown') AS Loyalty_0,
    coalesce(string_split(loyalty, '|')[2], 'unknown') AS Loyalty_1,
    coalesce(string_split(loyalty, '|')[3], 'unknown') AS Loyalty_2,
    coalesce(string_split(loyalty, '|')[4], 'unknown') AS Loyalty_3,
    name AS Name_r,
    house AS House,
    coalesce(blood_status, 'unknown') AS Blood_status,
    coalesce(wand, 'unknown') AS Wand
  FROM characters
  WHERE house IS NOT NULL AND name IS NOT NULL
), keys AS (
  SELECT Name_r FROM rows GROUP BY Name_r HAVING count(*) = 1
)
SELECT rows.* FROM rows JOIN keys USING (Name_r)
