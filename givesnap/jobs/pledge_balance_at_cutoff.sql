-- Pledge balance at the end of 2019 plus planned gifts.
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
, paid AS (
  SELECT pledge_number, sum(legal_amount) AS paid_after FROM ledger
  WHERE tx_gypm_ind = 'Y' AND fiscal_year > 2019 AND pledge_number IS NOT NULL GROUP BY pledge_number
), planned AS (
  SELECT tx_number, sum(legal_amount) AS planned_amount FROM ledger
  WHERE transaction_type IN ('BE', 'LE') AND fiscal_year <= 2019 GROUP BY tx_number
), q AS (
  SELECT l.household_id, l.tx_number, coalesce(pb.remaining_balance, 0) + coalesce(pd.paid_after, 0) AS contrib
  FROM ledger l
  JOIN pledge_balances pb ON pb.pledge_number = l.tx_number AND pb.pledge_amount > 0
  LEFT JOIN paid pd ON pd.pledge_number = l.tx_number
  WHERE l.tx_gypm_ind = 'P' AND l.fiscal_year <= 2019 AND l.hh_recognition_credit > 0
), pg AS (
  SELECT t.household_id, sum(p.planned_amount) AS planned_giving
  FROM (SELECT DISTINCT household_id, tx_number FROM q) t LEFT JOIN planned p ON p.tx_number = t.tx_number
  GROUP BY t.household_id
)
SELECT q.household_id, CAST(sum(q.contrib) AS DECIMAL(28,2)) AS pledge_balance,
  CAST(max(pg.planned_giving) AS DECIMAL(28,2)) AS planned_giving
FROM q JOIN pg ON pg.household_id = q.household_id
GROUP BY q.household_id
