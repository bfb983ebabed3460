-- Indicator index of each row's six categorical slots; categories from train rows.
WITH splits AS (
  SELECT row_id, house, CASE WHEN 5 * rk <= 3 * n THEN 'train' WHEN 5 * rk <= 4 * n THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT row_id, house,
               row_number() OVER (PARTITION BY house ORDER BY md5('247681768:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
               count(*) OVER (PARTITION BY house) AS n
        FROM training_snapshot)
), cells AS (
    SELECT row_id, 'loyalty_0' AS col, 0 AS col_order, loyalty_0 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_1' AS col, 1 AS col_order, loyalty_1 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_2' AS col, 2 AS col_order, loyalty_2 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'loyalty_3' AS col, 3 AS col_order, loyalty_3 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'skills_1' AS col, 4 AS col_order, skills_1 AS value FROM training_snapshot
    UNION ALL SELECT row_id, 'skills_2' AS col, 5 AS col_order, skills_2 AS value FROM training_snapshot
), cats AS (
  SELECT DISTINCT c.col, c.col_order, c.value FROM cells c JOIN splits USING (row_id) WHERE splits.split = 'train'
), sizes AS (
  SELECT col, col_order, count(*) AS k FROM cats GROUP BY col, col_order
), offsets AS (
  SELECT col, coalesce(sum(k) OVER (ORDER BY col_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes
), categories AS (
  SELECT cats.col, cats.value, (offsets.off + row_number() OVER (PARTITION BY cats.col ORDER BY cats.value) - 1)::INTEGER AS idx
  FROM cats JOIN offsets USING (col)
), onehot AS (
  SELECT cells.row_id, cells.col, cells.value, categories.idx FROM cells JOIN categories USING (col, value)
)
SELECT row_id, col AS "column", value, idx AS index FROM onehot
