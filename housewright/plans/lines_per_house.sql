-- Dialogue lines and distinct speakers per house of the speaking character.
WITH h AS (
  SELECT name, CASE WHEN count(DISTINCT house) = 1 THEN min(house) ELSE 'ambiguous' END AS house
  FROM characters WHERE house IS NOT NULL AND name IS NOT NULL GROUP BY name
)
SELECT coalesce(h.house, 'unmatched') AS house, count(*)::BIGINT AS lines, count(DISTINCT s.speaker)::BIGINT AS speakers
FROM script_lines s LEFT JOIN h ON s.speaker = h.name
GROUP BY 1
