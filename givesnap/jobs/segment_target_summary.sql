-- Households and label-year giving per loyalty segment.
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
, cru AS (
  SELECT household_id,
    sum(CASE WHEN fiscal_year = 2019 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END) AS c0,
    sum(CASE WHEN fiscal_year = 2018 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END) AS c1,
    sum(CASE WHEN fiscal_year = 2017 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END) AS c2,
    sum(CASE WHEN fiscal_year = 2016 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END) AS c3,
    sum(CASE WHEN fiscal_year = 2015 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END) AS c4,
    coalesce(sum(CASE WHEN fiscal_year <= 2019 AND tx_gypm_ind <> 'P' AND cru_flag = 'Y' THEN hh_recognition_credit END), 0) AS cru_total,
    coalesce(sum(CASE WHEN fiscal_year <= 2019 THEN hh_recognition_credit END), 0) AS all_total,
    sum(CASE WHEN fiscal_year = 2020 AND tx_gypm_ind <> 'Y' THEN hh_recognition_credit END) AS t1,
    sum(CASE WHEN fiscal_year = 2021 AND tx_gypm_ind <> 'Y' THEN hh_recognition_credit END) AS t2
  FROM ledger GROUP BY household_id
)
, seg AS (SELECT household_id, CASE WHEN coalesce(c0 > 0, false) AND coalesce(c1 > 0, false) AND coalesce(c2 > 0, false) THEN 'Loyal 3+'
    WHEN CAST(coalesce(c0 > 0, false) AS INT) + CAST(coalesce(c1 > 0, false) AS INT) + CAST(coalesce(c2 > 0, false) AS INT) = 2 THEN 'Loyal 2 of 3'
    WHEN c0 > 0 THEN 'Donor' WHEN c1 > 0 THEN 'LYBUNT' WHEN c2 > 0 OR c3 > 0 OR c4 > 0 THEN 'PYBUNT'
    WHEN cru_total > 0 THEN 'Lapsed' WHEN all_total > 0 THEN 'Non' ELSE 'Never' END AS segment,
    CASE WHEN t1 IS NULL AND t2 IS NULL THEN NULL ELSE coalesce(t1, 0) + coalesce(t2, 0) END AS tgt FROM cru
), hh AS (SELECT household_id FROM constituents WHERE household_id IS NOT NULL UNION SELECT household_id FROM ledger)
SELECT coalesce(s.segment, 'Never') AS segment, count(*) AS households, CAST(sum(s.tgt) AS DECIMAL(28,2)) AS target_ngc
FROM hh LEFT JOIN seg s ON s.household_id = hh.household_id
GROUP BY coalesce(s.segment, 'Never')
