-- Skills, job, loyalty and remaining groups of labelled rows, inner-joined on name.
WITH l AS (SELECT * FROM characters WHERE house IS NOT NULL)
SELECT
  coalesce(string_split(s.skills, '|')[1], 'unknown') AS Skills_0,
  coalesce(string_split(s.skills, '|')[2], 'unknown') AS Skills_1,
  coalesce(string_split(s.skills, '|')[3], 'unknown') AS Skills_2,
  coalesce(string_split(j.job, '|')[1], 'unknown') AS Job_0,
  coalesce(string_split(j.job, '|')[2], 'unknown') AS Job_1,
  coalesce(string_split(j.job, '|')[3], 'unknown') AS Job_2,
  coalesce(string_split(y.loyalty, '|')[1], 'unknown') AS Loyalty_0,
  coalesce(string_split(y.loyalty, '|')[2], 'unknown') AS Loyalty_1,
  coalesce(string_split(y.loyalty, '|')[3], 'unknown') AS Loyalty_2,
  coalesce(string_split(y.loyalty, '|')[4], 'unknown') AS Loyalty_3,
  r.name AS Name_r,
  r.house AS House,
  coalesce(r.blood_status, 'unknown') AS Blood_status,
  coalesce(r.wand, 'unknown') AS Wand
FROM l s JOIN l j ON s.name = j.name JOIN l y ON s.name = y.name JOIN l r ON s.name = r.name
