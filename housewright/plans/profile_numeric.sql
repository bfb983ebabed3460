-- Range, moments, quantiles and zeros of each numeric column of the trial log.
(WITH v AS (SELECT max_depth::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'max_depth' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT max_features::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'max_features' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT min_samples_leaf::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'min_samples_leaf' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT min_samples_split::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'min_samples_split' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT val_accuracy::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'val_accuracy' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT val_f1::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'val_f1' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT val_log_loss::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'val_log_loss' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT val_roc_auc::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'val_roc_auc' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
UNION ALL
(WITH v AS (SELECT test_accuracy::DOUBLE AS x FROM trial_runs), mu AS (SELECT avg(x) AS mu FROM v)
  SELECT 'test_accuracy' AS "column", count(x)::BIGINT AS count, (count(*) - count(x))::BIGINT AS missing,
         min(x) AS min, max(x) AS max, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
         CASE WHEN stddev_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
         count(*) FILTER (WHERE x = 0)::BIGINT AS zeros
  FROM v CROSS JOIN mu)
