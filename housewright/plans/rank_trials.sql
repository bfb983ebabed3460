-- Finished trials ranked by validation accuracy, ties sharing a rank.
SELECT run_id, estimator, val_accuracy, rank() OVER (ORDER BY val_accuracy DESC)::INTEGER AS rank
FROM trial_runs
WHERE status = 'FINISHED' AND val_accuracy IS NOT NULL
