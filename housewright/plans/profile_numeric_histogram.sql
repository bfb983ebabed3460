-- Ten equal-width bins per numeric column of the trial log.
(WITH v AS (SELECT max_depth::DOUBLE AS x FROM trial_runs WHERE max_depth IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'max_depth' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x FROM trial_runs WHERE max_features IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'max_features' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x FROM trial_runs WHERE min_samples_leaf IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'min_samples_leaf' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x FROM trial_runs WHERE min_samples_split IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'min_samples_split' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x FROM trial_runs WHERE val_accuracy IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'val_accuracy' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT val_f1::DOUBLE AS x FROM trial_runs WHERE val_f1 IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'val_f1' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT val_log_loss::DOUBLE AS x FROM trial_runs WHERE val_log_loss IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'val_log_loss' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT val_roc_auc::DOUBLE AS x FROM trial_runs WHERE val_roc_auc IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'val_roc_auc' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
UNION ALL
(WITH v AS (SELECT test_accuracy::DOUBLE AS x FROM trial_runs WHERE test_accuracy IS NOT NULL),
       r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
       b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10))::INTEGER + 1, 10) END AS bin
             FROM v CROSS JOIN r),
       grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
  SELECT 'test_accuracy' AS "column", grid.bin, r.lo + (grid.bin - 1) * ((r.hi - r.lo) / 10) AS lower,
         r.lo + grid.bin * ((r.hi - r.lo) / 10) AS upper,
         (SELECT count(*) FROM b WHERE b.bin = grid.bin)::BIGINT AS count
  FROM grid CROSS JOIN r WHERE r.lo IS NOT NULL)
