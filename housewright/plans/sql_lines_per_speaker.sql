-- Lines per film and speaker; a null speaker is a group of its own.
SELECT film, speaker, count(*)::BIGINT AS lines FROM script_lines GROUP BY film, speaker
