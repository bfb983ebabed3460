-- Pearson correlation of null indicators for every pair of roster columns.
SELECT 'id' AS column_a, 'name' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((name IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (name IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'gender' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((gender IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (gender IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'job' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((job IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (job IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'house' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((house IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (house IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'wand' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((wand IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (wand IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'id' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((id IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((id IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'gender' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((gender IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (gender IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'job' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((job IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (job IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'house' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((house IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (house IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'wand' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((wand IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (wand IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'name' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((name IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((name IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'job' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((job IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (job IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'house' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((house IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (house IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'wand' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((wand IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (wand IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'gender' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((gender IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((gender IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'house' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((house IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (house IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'wand' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((wand IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (wand IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'job' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((job IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((job IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'wand' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((wand IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (wand IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'house' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((house IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((house IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'patronus' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((patronus IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (patronus IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'wand' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((wand IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((wand IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'species' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((species IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (species IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'patronus' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((patronus IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((patronus IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'blood_status' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((blood_status IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (blood_status IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'species' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((species IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((species IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'hair_colour' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((hair_colour IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (hair_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'blood_status' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((blood_status IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((blood_status IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'hair_colour' AS column_a, 'eye_colour' AS column_b,
  CASE WHEN var_pop((hair_colour IS NULL)::DOUBLE) > 0 AND var_pop((eye_colour IS NULL)::DOUBLE) > 0
       THEN corr((hair_colour IS NULL)::DOUBLE, (eye_colour IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'hair_colour' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((hair_colour IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((hair_colour IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'hair_colour' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((hair_colour IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((hair_colour IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'hair_colour' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((hair_colour IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((hair_colour IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'hair_colour' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((hair_colour IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((hair_colour IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'eye_colour' AS column_a, 'loyalty' AS column_b,
  CASE WHEN var_pop((eye_colour IS NULL)::DOUBLE) > 0 AND var_pop((loyalty IS NULL)::DOUBLE) > 0
       THEN corr((eye_colour IS NULL)::DOUBLE, (loyalty IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'eye_colour' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((eye_colour IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((eye_colour IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'eye_colour' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((eye_colour IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((eye_colour IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'eye_colour' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((eye_colour IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((eye_colour IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'loyalty' AS column_a, 'skills' AS column_b,
  CASE WHEN var_pop((loyalty IS NULL)::DOUBLE) > 0 AND var_pop((skills IS NULL)::DOUBLE) > 0
       THEN corr((loyalty IS NULL)::DOUBLE, (skills IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'loyalty' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((loyalty IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((loyalty IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'loyalty' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((loyalty IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((loyalty IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'skills' AS column_a, 'birth' AS column_b,
  CASE WHEN var_pop((skills IS NULL)::DOUBLE) > 0 AND var_pop((birth IS NULL)::DOUBLE) > 0
       THEN corr((skills IS NULL)::DOUBLE, (birth IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'skills' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((skills IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((skills IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
UNION ALL
SELECT 'birth' AS column_a, 'death' AS column_b,
  CASE WHEN var_pop((birth IS NULL)::DOUBLE) > 0 AND var_pop((death IS NULL)::DOUBLE) > 0
       THEN corr((birth IS NULL)::DOUBLE, (death IS NULL)::DOUBLE) END AS correlation
FROM characters
