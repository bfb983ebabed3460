-- Accuracy, weighted precision, recall, F1 and log loss per split of the rule's scores.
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
rowsc AS (SELECT DISTINCT row_id, split, actual, predicted FROM scores),
cls AS (SELECT DISTINCT split, actual AS c FROM rowsc UNION SELECT DISTINCT split, predicted FROM rowsc),
pc AS (
  SELECT cls.split, cls.c,
         (SELECT count(*) FROM rowsc r WHERE r.split = cls.split AND r.actual = cls.c) AS s,
         (SELECT count(*) FROM rowsc r WHERE r.split = cls.split AND r.predicted = cls.c) AS p,
         (SELECT count(*) FROM rowsc r WHERE r.split = cls.split AND r.actual = cls.c AND r.predicted = cls.c) AS tp
  FROM cls
), m AS (
  SELECT split, c, s, CASE WHEN p > 0 THEN tp / p ELSE 0 END AS prec, CASE WHEN s > 0 THEN tp / s ELSE 0 END AS rec, tp FROM pc
), agg AS (
  SELECT split, sum(tp) / sum(s) AS accuracy, sum(s * prec) / sum(s) AS precision_weighted,
         sum(s * rec) / sum(s) AS recall_weighted,
         sum(s * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(s) AS f1_weighted
  FROM m GROUP BY split
), loss AS (
  SELECT split, avg(-ln(least(greatest(probability, 1e-15), 1 - 1e-15))) AS log_loss FROM scores WHERE house = actual GROUP BY split
)
SELECT split, 'accuracy' AS metric, accuracy AS value FROM agg
UNION ALL SELECT split, 'precision_weighted', precision_weighted FROM agg
UNION ALL SELECT split, 'recall_weighted', recall_weighted FROM agg
UNION ALL SELECT split, 'f1_weighted', f1_weighted FROM agg
UNION ALL SELECT split, 'log_loss', log_loss FROM loss
