-- Per-house probabilities and prediction of the fixed loyalty rule for every snapshot row.
WITH splits AS (
  SELECT row_id, house, CASE WHEN 5 * rk <= 3 * n THEN 'train' WHEN 5 * rk <= 4 * n THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT row_id, house,
               row_number() OVER (PARTITION BY house ORDER BY md5('247681768:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
               count(*) OVER (PARTITION BY house) AS n
        FROM training_snapshot)
), houses AS (SELECT DISTINCT house AS h FROM training_snapshot),
weights AS (
  SELECT t.row_id, s.split, t.house AS actual, houses.h AS house,
         1.0 + 3.0 * (t.loyalty_0 = houses.h || ' House')::INTEGER + (t.loyalty_1 = houses.h || ' House')::INTEGER
             + (t.loyalty_2 = houses.h || ' House')::INTEGER + (t.loyalty_3 = houses.h || ' House')::INTEGER AS w
  FROM training_snapshot t JOIN splits s USING (row_id) CROSS JOIN houses
), scores AS (
  SELECT row_id, split, actual, house, w / sum(w) OVER (PARTITION BY row_id) AS probability,
         first_value(house) OVER (PARTITION BY row_id ORDER BY w DESC, house
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS predicted
  FROM weights
)
SELECT row_id, split, actual, house, probability, predicted FROM scores
