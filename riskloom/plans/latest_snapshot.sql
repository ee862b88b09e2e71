-- The newest completed run of the run history.
SELECT run_id, run_dir, as_of, finished_at
FROM runs
WHERE status = 'completed'
ORDER BY run_id DESC
LIMIT 1
