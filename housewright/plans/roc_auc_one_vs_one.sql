-- Prevalence-weighted one-against-one ROC AUC per split, by brute force over row pairs.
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
),
p AS (SELECT row_id, split, actual, house, probability FROM scores),
present AS (SELECT DISTINCT split, actual AS c FROM p),
pairs AS (SELECT a.split, a.c AS a, b.c AS b FROM present a JOIN present b ON a.split = b.split AND a.c < b.c),
dir AS (
  SELECT pairs.split, pairs.a, pairs.b,
         (SELECT avg(CASE WHEN x.probability > y.probability THEN 1.0 WHEN x.probability = y.probability THEN 0.5 ELSE 0.0 END)
          FROM p x JOIN p y ON x.split = y.split AND x.house = y.house
          WHERE x.split = pairs.split AND x.house = pairs.a AND x.actual = pairs.a AND y.actual = pairs.b) AS a_ab,
         (SELECT avg(CASE WHEN x.probability > y.probability THEN 1.0 WHEN x.probability = y.probability THEN 0.5 ELSE 0.0 END)
          FROM p x JOIN p y ON x.split = y.split AND x.house = y.house
          WHERE x.split = pairs.split AND x.house = pairs.b AND x.actual = pairs.b AND y.actual = pairs.a) AS a_ba,
         (SELECT count(DISTINCT row_id) FROM p WHERE p.split = pairs.split AND p.actual IN (pairs.a, pairs.b)) AS w
  FROM pairs
), splits_present AS (SELECT DISTINCT split FROM p)
SELECT s.split, (SELECT sum(w * (a_ab + a_ba) / 2) / sum(w) FROM dir WHERE dir.split = s.split) AS roc_auc
FROM splits_present s
