-- Households lapsed at 2019 by loyalty segment, and those that gave again in 2020 or 2021.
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
, giving AS (
  SELECT household_id,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year = 2019 - 0 THEN hh_recognition_credit END), 0) AS c0,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year = 2019 - 1 THEN hh_recognition_credit END), 0) AS c1,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year = 2019 - 2 THEN hh_recognition_credit END), 0) AS c2,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year = 2019 - 3 THEN hh_recognition_credit END), 0) AS c3,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year = 2019 - 4 THEN hh_recognition_credit END), 0) AS c4,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'P' AND cru_flag = 'Y' AND fiscal_year <= 2019 THEN hh_recognition_credit END), 0) AS cru,
    coalesce(sum(CASE WHEN fiscal_year <= 2019 THEN hh_recognition_credit END), 0) AS cash_pledge,
    coalesce(sum(CASE WHEN tx_gypm_ind <> 'Y' AND fiscal_year IN (2020, 2021) THEN hh_recognition_credit END), 0) AS ngc
  FROM ledger GROUP BY household_id
), segments AS (
  SELECT *, CASE
    WHEN c0 > 0 AND c1 > 0 AND c2 > 0 THEN 'Loyal 3+'
    WHEN CAST(c0 > 0 AS INT) + CAST(c1 > 0 AS INT) + CAST(c2 > 0 AS INT) = 2 THEN 'Loyal 2 of 3'
    WHEN c0 > 0 THEN 'Donor' WHEN c1 > 0 THEN 'LYBUNT' WHEN c2 > 0 OR c3 > 0 OR c4 > 0 THEN 'PYBUNT'
    WHEN cru > 0 THEN 'Lapsed' WHEN cash_pledge > 0 THEN 'Non' ELSE 'Never' END AS segment
  FROM giving
)
SELECT segment AS cru_giving_segment, count(*) AS lapsed, count(*) FILTER (ngc > 0) AS reactivated,
  CAST(count(*) FILTER (ngc > 0) AS DOUBLE) / count(*) AS reactivation_rate,
  CAST(coalesce(sum(ngc) FILTER (ngc > 0), 0) AS DECIMAL(28,2)) AS target_ngc
FROM segments WHERE segment IN ('Loyal 2 of 3', 'LYBUNT', 'PYBUNT', 'Lapsed') AND NOT c0 > 0
GROUP BY segment
