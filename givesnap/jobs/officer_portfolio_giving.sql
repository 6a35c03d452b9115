-- Households each officer manages at the 2019 cutoff and their giving in 2020 and 2021.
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
, tn AS (
  SELECT household_id, CAST(sum(hh_recognition_credit) AS DECIMAL(28,2)) AS target_ngc
  FROM ledger WHERE fiscal_year IN (2020, 2021) AND tx_gypm_ind <> 'Y' GROUP BY household_id
)
, t AS (
  SELECT prospect_id, officer_id, start_dt, stop_dt, e,
    CAST(ceil(round(((year(e) - year(date_trunc('month', start_dt))) * 12 + month(e) - month(date_trunc('month', start_dt)) + CASE WHEN day(e) = day(date_trunc('month', start_dt)) OR (e = last_day(e) AND date_trunc('month', start_dt) = last_day(date_trunc('month', start_dt))) THEN 0 ELSE (day(e) - day(date_trunc('month', start_dt))) / 31.0 END), 8)) AS BIGINT) AS months_assigned,
    CAST(ceil(round(((year(DATE '2019-08-31') - year(e)) * 12 + month(DATE '2019-08-31') - month(e) + CASE WHEN day(DATE '2019-08-31') = day(e) OR (DATE '2019-08-31' = last_day(DATE '2019-08-31') AND e = last_day(e)) THEN 0 ELSE (day(DATE '2019-08-31') - day(e)) / 31.0 END), 8)) AS BIGINT) AS months_since,
    (start_dt <= DATE '2019-08-31' AND (stop_dt IS NULL OR stop_dt >= DATE '2019-08-31')) AS is_current
  FROM (
    SELECT DISTINCT prospect_id, officer_id, start_dt, stop_dt,
      last_day(least(coalesce(stop_dt, DATE '2019-08-31'), DATE '2019-08-31')) AS e
    FROM assignments WHERE assignment_type IN ('PM', 'PP') AND start_dt <= DATE '2019-08-31'
  )
), tnure AS (
  SELECT t.*, s.report_name AS officer_name FROM t LEFT JOIN staff_officers s ON s.officer_id = t.officer_id
    AND s.start_dt <= DATE '2019-08-31' AND (s.stop_dt IS NULL OR s.stop_dt >= DATE '2019-08-31')
)
, prog AS (
  SELECT *, (year(coalesce(start_date, date_added)) + CASE WHEN month(coalesce(start_date, date_added)) >= 9 THEN 1 ELSE 0 END) AS start_fy,
    coalesce((year(stop_date) + CASE WHEN month(stop_date) >= 9 THEN 1 ELSE 0 END), CASE WHEN active_ind = 'N' THEN (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END) END) AS stop_fy
  FROM prospect_programs
), bridge AS (
  SELECT DISTINCT c.household_id, p.prospect_id FROM prog p JOIN constituents c ON c.id_number = p.id_number
  WHERE p.start_fy <= 2019 AND (p.stop_fy IS NULL OR p.stop_fy > 2019)
)
, portfolio AS (
  SELECT DISTINCT tnure.officer_id, b.household_id
  FROM tnure JOIN bridge b ON b.prospect_id = tnure.prospect_id
  WHERE tnure.is_current AND tnure.officer_id IS NOT NULL
)
SELECT p.officer_id, count(*) AS households, CAST(coalesce(sum(tn.target_ngc), 0) AS DECIMAL(28,2)) AS target_ngc
FROM portfolio p LEFT JOIN tn ON tn.household_id = p.household_id
GROUP BY p.officer_id
