-- Five measures in 2020 and 2021.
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
, hh AS (SELECT DISTINCT household_id FROM ledger), t AS (SELECT unnest(range(1, 3)) AS target)
SELECT hh.household_id, CAST(t.target AS INTEGER) AS target,
  CAST(sum(CASE WHEN l.tx_gypm_ind <> 'P' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS cash,
  CAST(sum(CASE WHEN l.tx_gypm_ind = 'P' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS pledge,
  CAST(sum(CASE WHEN l.tx_gypm_ind <> 'Y' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS ngc,
  CAST(sum(CASE WHEN l.tx_gypm_ind <> 'P' AND l.af_flag = 'Y' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS af,
  CAST(sum(CASE WHEN l.tx_gypm_ind <> 'P' AND l.cru_flag = 'Y' THEN l.hh_recognition_credit END) AS DECIMAL(28,2)) AS cru
FROM hh CROSS JOIN t
LEFT JOIN ledger l ON l.household_id = hh.household_id AND l.fiscal_year = 2019 + t.target
GROUP BY hh.household_id, t.target
