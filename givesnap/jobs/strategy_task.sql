-- Earliest scheduled latest open strategy task per household at the 2019 cutoff.
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prospect_id ORDER BY date_added DESC, task_id) AS rn
    FROM prospect_tasks WHERE task_code = 'ST' AND date_added < TIMESTAMP '2019-08-31 00:00:00'
      AND task_status_code IS NOT NULL AND task_status_code NOT IN (4, 5)
  ) WHERE rn = 1
), ph AS (
  SELECT DISTINCT c.household_id, p.prospect_id FROM prospect_programs p JOIN constituents c ON c.id_number = p.id_number
), x AS (
  SELECT ph.household_id, t.*, row_number() OVER (PARTITION BY ph.household_id ORDER BY t.sched_date NULLS LAST, t.task_id) AS r2
  FROM t JOIN ph ON ph.prospect_id = t.prospect_id
)
SELECT household_id, sched_date AS strategy_sched_date, CASE WHEN task_description IS NOT NULL THEN 'Y' END AS has_strategy_flag
FROM x WHERE r2 = 1
