-- Rows, columns, missing cells and repeated rows of the roster.
SELECT count(*)::BIGINT AS rows, 15 AS columns, sum(nulls)::BIGINT AS missing_cells,
       sum(nulls) / (count(*) * 15.0) AS missing_share,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM characters)))::BIGINT AS duplicate_rows
FROM (SELECT (id IS NULL)::INTEGER + (name IS NULL)::INTEGER + (gender IS NULL)::INTEGER + (job IS NULL)::INTEGER + (house IS NULL)::INTEGER + (wand IS NULL)::INTEGER + (patronus IS NULL)::INTEGER + (species IS NULL)::INTEGER + (blood_status IS NULL)::INTEGER + (hair_colour IS NULL)::INTEGER + (eye_colour IS NULL)::INTEGER + (loyalty IS NULL)::INTEGER + (skills IS NULL)::INTEGER + (birth IS NULL)::INTEGER + (death IS NULL)::INTEGER AS nulls FROM characters)
