-- One hundred snapshot rows with the smallest seeded md5 draw keys.
SELECT * FROM training_snapshot
ORDER BY md5('247681768:' || CAST(row_id AS VARCHAR)), row_id
LIMIT 100
