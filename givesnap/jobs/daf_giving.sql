-- Donor-advised-fund rows and credit through 2019.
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
, daf_tx AS (SELECT DISTINCT tx_number FROM ledger WHERE associated_code = 'D')
SELECT l.household_id,
  count(CASE WHEN d.tx_number IS NOT NULL AND l.fiscal_year <= 2019 THEN 1 END) AS daf_gifts,
  CAST(coalesce(sum(CASE WHEN d.tx_number IS NOT NULL AND l.fiscal_year <= 2019 THEN l.hh_recognition_credit END), 0) AS DECIMAL(28,2)) AS daf_gifts_amt
FROM ledger l LEFT JOIN daf_tx d ON d.tx_number = l.tx_number
GROUP BY l.household_id
