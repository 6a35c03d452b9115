-- Optional model columns of the eligible persons at 2019.
WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tx_number, tx_sequence
      ORDER BY posted_at DESC, hh_recognition_credit DESC, household_id NULLS FIRST, pledge_number NULLS FIRST,
        tx_gypm_ind NULLS FIRST, transaction_type NULLS FIRST, associated_code NULLS FIRST, payment_type NULLS FIRST,
        allocation_code NULLS FIRST, date_of_record NULLS FIRST, fiscal_year NULLS FIRST, legal_amount NULLS FIRST,
        af_flag NULLS FIRST, cru_flag NULLS FIRST) AS rn
    FROM gift_ledger
    WHERE household_id IS NOT NULL AND date_of_record IS NOT NULL AND hh_recognition_credit IS NOT NULL
      AND tx_gypm_ind IN ('G', 'Y', 'P', 'M')
  ) WHERE rn = 1
)
, gave AS (
  SELECT DISTINCT household_id FROM ledger WHERE fiscal_year <= 2019 AND hh_recognition_credit > 0
), prog AS (
  SELECT id_number, program_code,
    year(coalesce(start_date, date_added)) + CASE WHEN month(coalesce(start_date, date_added)) >= 9 THEN 1 ELSE 0 END AS start_fy
  FROM prospect_programs
), km AS (
  SELECT DISTINCT c.household_id FROM prog p JOIN constituents c ON c.id_number = p.id_number
  WHERE p.program_code = 'KM' AND p.start_fy <= 2019
)
, eligible AS (
SELECT c.id_number, c.household_id, CASE WHEN c.id_number = c.household_id THEN 'Y' ELSE 'N' END AS hh_primary
FROM constituents c
WHERE c.person_or_org = 'P' AND c.record_status_code IS NOT NULL AND c.record_status_code NOT IN ('I', 'X')
  AND (c.degrees_concat IS NOT NULL
    OR c.household_id IN (SELECT household_id FROM gave)
    OR c.household_id IN (SELECT household_id FROM km))
), t AS (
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
, strategy AS (SELECT household_id FROM x WHERE r2 = 1 AND task_description IS NOT NULL)
, cru AS (
  SELECT household_id, sum(hh_recognition_credit) FILTER (fiscal_year = 2018) AS last_year,
    sum(hh_recognition_credit) FILTER (fiscal_year <= 2019) AS total
  FROM ledger WHERE tx_gypm_ind <> 'P' AND cru_flag = 'Y' GROUP BY household_id
)
SELECT c.id_number,
  CASE WHEN coalesce(trim(c.program_group), '') = '' THEN 'Missing' WHEN trim(c.program_group) = 'UNK' THEN 'FT' ELSE trim(c.program_group) END AS program_group,
  CASE WHEN g.last_year > 0 THEN 1 ELSE 0 END AS cru_tfy1_flag,
  CASE WHEN g.last_year >= 10000 THEN 1 ELSE 0 END AS cru_tfy1_10k_flag,
  CASE WHEN s.household_id IS NOT NULL THEN 'Y' ELSE 'N' END AS strategy_flag,
  greatest(1, coalesce(len(string_split(c.degrees_concat, ';')) - 1, 0)) AS degree_separators,
  c.id_number = c.household_id AND c.record_status_code = 'A' AS active_primary,
  coalesce(CASE WHEN regexp_full_match(trim(c.first_year), '[0-9]+') THEN TRY_CAST(trim(c.first_year) AS INTEGER) END > 0, false) AS degree_holder,
  coalesce(g.total > 0, false) AS past_donor
FROM eligible e JOIN constituents c ON c.id_number = e.id_number
LEFT JOIN cru g ON g.household_id = c.household_id LEFT JOIN strategy s ON s.household_id = c.household_id
