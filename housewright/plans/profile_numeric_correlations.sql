-- Pearson and Spearman correlation for every pair of numeric trial-log columns.
(WITH v AS (SELECT max_depth::DOUBLE AS x, max_features::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND max_features IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'max_features' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, min_samples_leaf::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND min_samples_leaf IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'min_samples_leaf' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, min_samples_split::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND min_samples_split IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'min_samples_split' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, val_accuracy::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND val_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'val_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, val_f1::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND val_f1 IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'val_f1' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_depth::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE max_depth IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_depth' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, min_samples_leaf::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND min_samples_leaf IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'min_samples_leaf' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, min_samples_split::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND min_samples_split IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'min_samples_split' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, val_accuracy::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND val_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'val_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, val_f1::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND val_f1 IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'val_f1' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE max_features IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'max_features' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, min_samples_split::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND min_samples_split IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'min_samples_split' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, val_accuracy::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND val_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'val_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, val_f1::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND val_f1 IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'val_f1' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE min_samples_leaf IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_leaf' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x, val_accuracy::DOUBLE AS y FROM trial_runs WHERE min_samples_split IS NOT NULL AND val_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_split' AS column_a, 'val_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x, val_f1::DOUBLE AS y FROM trial_runs WHERE min_samples_split IS NOT NULL AND val_f1 IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_split' AS column_a, 'val_f1' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE min_samples_split IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_split' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE min_samples_split IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_split' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE min_samples_split IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'min_samples_split' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x, val_f1::DOUBLE AS y FROM trial_runs WHERE val_accuracy IS NOT NULL AND val_f1 IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_accuracy' AS column_a, 'val_f1' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE val_accuracy IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_accuracy' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE val_accuracy IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_accuracy' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE val_accuracy IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_accuracy' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_f1::DOUBLE AS x, val_log_loss::DOUBLE AS y FROM trial_runs WHERE val_f1 IS NOT NULL AND val_log_loss IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_f1' AS column_a, 'val_log_loss' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_f1::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE val_f1 IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_f1' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_f1::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE val_f1 IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_f1' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_log_loss::DOUBLE AS x, val_roc_auc::DOUBLE AS y FROM trial_runs WHERE val_log_loss IS NOT NULL AND val_roc_auc IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_log_loss' AS column_a, 'val_roc_auc' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_log_loss::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE val_log_loss IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_log_loss' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
UNION ALL
(WITH v AS (SELECT val_roc_auc::DOUBLE AS x, test_accuracy::DOUBLE AS y FROM trial_runs WHERE val_roc_auc IS NOT NULL AND test_accuracy IS NOT NULL),
       r AS (SELECT x, y,
                    rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                    rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
  SELECT 'val_roc_auc' AS column_a, 'test_accuracy' AS column_b, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(rx, ry) END AS spearman
  FROM r)
