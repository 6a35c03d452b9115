-- First fiscal year through 2019 with positive credit and that year's sums.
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
, fy AS (
  SELECT household_id, min(fiscal_year) AS first_year FROM ledger
  WHERE fiscal_year <= 2019 AND hh_recognition_credit > 0 GROUP BY household_id
)
SELECT f.household_id, CAST(f.first_year AS INTEGER) AS first_year,
  CAST(sum(CASE WHEN l.tx_gypm_ind <> 'P' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS first_year_cash_amt,
  CAST(sum(CASE WHEN l.tx_gypm_ind = 'P' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS first_year_pledge_amt
FROM fy f JOIN ledger l ON l.household_id = f.household_id AND l.fiscal_year = f.first_year
GROUP BY f.household_id, f.first_year
