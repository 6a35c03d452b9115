-- Every credited gift or pledge with the household's last contact of the 365 days before it.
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
, gifts AS (
  SELECT household_id, tx_number, min(CAST(date_of_record AS DATE)) AS gift_date,
    CAST(sum(hh_recognition_credit) AS DECIMAL(28,2)) AS receipt_credit
  FROM ledger WHERE tx_gypm_ind IN ('G', 'P') GROUP BY ALL HAVING sum(hh_recognition_credit) > 0
), reports AS (
  SELECT DISTINCT c.household_id, r.contact_date, r.report_id, r.contact_type, r.author_id
  FROM contact_reports r JOIN constituents c ON c.id_number = r.id_number
), linked AS (
  SELECT g.*, r.* EXCLUDE (household_id),
    row_number() OVER (PARTITION BY g.household_id, g.tx_number ORDER BY r.contact_date DESC NULLS LAST, r.report_id DESC) AS rn
  FROM gifts g LEFT JOIN reports r ON r.household_id = g.household_id
    AND CAST(r.contact_date AS DATE) BETWEEN g.gift_date - 365 AND g.gift_date
)
SELECT household_id, tx_number, gift_date, receipt_credit, report_id, contact_type, author_id,
  date_diff('day', CAST(contact_date AS DATE), gift_date) AS days_before
FROM linked WHERE rn = 1
