WITH RECURSIVE runs AS (
    SELECT run.run_id, run.state, parent.run_id AS parent_id
    FROM refine_runs AS run
    LEFT JOIN refine_runs AS parent ON parent.run_id = run.retry_of AND parent.started_at < run.started_at
), attempts AS (
    SELECT run_id, state, run_id AS first_run_id, 1 AS attempt FROM runs WHERE parent_id IS NULL
    UNION ALL
    SELECT runs.run_id, runs.state, first_run_id, attempt + 1 FROM attempts JOIN runs ON parent_id = attempts.run_id
)
SELECT run_id, first_run_id, attempt, count(*) OVER chain AS chain_runs,
       bool_or(state = 'SUCCEEDED') OVER chain AS chain_succeeded
FROM attempts
WINDOW chain AS (PARTITION BY first_run_id)
