-- Spells with type and light cut to the text before the first comma.
SELECT id, name, incantation,
  CASE WHEN strpos(type, ',') > 0 THEN left(type, strpos(type, ',') - 1) ELSE type END AS type,
  effect,
  CASE WHEN strpos(light, ',') > 0 THEN left(light, strpos(light, ',') - 1) ELSE light END AS light
FROM spells
