-- Persons kept by the snapshot at 2019: active individuals with a degree, a
-- household that gave by 2019, or a household with a major-gift prospect
-- record started by 2019.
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
SELECT c.id_number, c.household_id, CASE WHEN c.id_number = c.household_id THEN 'Y' ELSE 'N' END AS hh_primary
FROM constituents c
WHERE c.person_or_org = 'P' AND c.record_status_code IS NOT NULL AND c.record_status_code NOT IN ('I', 'X')
  AND (c.degrees_concat IS NOT NULL
    OR c.household_id IN (SELECT household_id FROM gave)
    OR c.household_id IN (SELECT household_id FROM km))
