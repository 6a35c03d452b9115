-- Giving per fiscal year from the ledger rebuilt as each year end of 2014 to 2023 knew it, beside today's.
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
, years AS (SELECT CAST(unnest(range(2014, 2024)) AS INTEGER) AS known_fy)
, known AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.known_fy, l.*, row_number() OVER (
      PARTITION BY known_fy, tx_number, tx_sequence
      ORDER BY posted_at DESC, hh_recognition_credit DESC, household_id NULLS FIRST, pledge_number NULLS FIRST,
        tx_gypm_ind NULLS FIRST, transaction_type NULLS FIRST, associated_code NULLS FIRST, payment_type NULLS FIRST,
        allocation_code NULLS FIRST, date_of_record NULLS FIRST, fiscal_year NULLS FIRST, legal_amount NULLS FIRST,
        af_flag NULLS FIRST, cru_flag NULLS FIRST) AS rn
    FROM years k JOIN gift_ledger l ON l.posted_at < make_date(k.known_fy, 9, 1)
    WHERE household_id IS NOT NULL AND date_of_record IS NOT NULL AND hh_recognition_credit IS NOT NULL
      AND tx_gypm_ind IN ('G', 'Y', 'P', 'M')
  ) WHERE rn = 1
)
SELECT k.fiscal_year, k.known_fy, CAST(sum(k.hh_recognition_credit) AS DECIMAL(28,2)) AS credit,
  count(DISTINCT CASE WHEN k.hh_recognition_credit > 0 THEN k.household_id END) AS donors,
  CAST(coalesce(any_value(n.credit), 0) AS DECIMAL(28,2)) AS credit_now, coalesce(any_value(n.donors), 0) AS donors_now
FROM known k LEFT JOIN (
  SELECT fiscal_year, sum(hh_recognition_credit) AS credit,
    count(DISTINCT CASE WHEN hh_recognition_credit > 0 THEN household_id END) AS donors
  FROM ledger GROUP BY fiscal_year
) n ON n.fiscal_year = k.fiscal_year
WHERE k.fiscal_year <= k.known_fy
GROUP BY k.fiscal_year, k.known_fy
