-- First twenty roster rows in export order: id read as a whole number.
SELECT *
FROM characters
ORDER BY TRY_CAST(id AS DECIMAL(38, 0)) NULLS LAST, id
LIMIT 20
