-- Tenure of manager assignments begun by the 2019 cutoff.
WITH t AS (
  SELECT prospect_id, officer_id, start_dt, stop_dt, e,
    CAST(ceil(round(((year(e) - year(date_trunc('month', start_dt))) * 12 + month(e) - month(date_trunc('month', start_dt)) + CASE WHEN day(e) = day(date_trunc('month', start_dt)) OR (e = last_day(e) AND date_trunc('month', start_dt) = last_day(date_trunc('month', start_dt))) THEN 0 ELSE (day(e) - day(date_trunc('month', start_dt))) / 31.0 END), 8)) AS BIGINT) AS months_assigned,
    CAST(ceil(round(((year(DATE '2019-08-31') - year(e)) * 12 + month(DATE '2019-08-31') - month(e) + CASE WHEN day(DATE '2019-08-31') = day(e) OR (DATE '2019-08-31' = last_day(DATE '2019-08-31') AND e = last_day(e)) THEN 0 ELSE (day(DATE '2019-08-31') - day(e)) / 31.0 END), 8)) AS BIGINT) AS months_since,
    (start_dt <= DATE '2019-08-31' AND (stop_dt IS NULL OR stop_dt >= DATE '2019-08-31')) AS is_current
  FROM (
    SELECT DISTINCT prospect_id, officer_id, start_dt, stop_dt,
      last_day(least(coalesce(stop_dt, DATE '2019-08-31'), DATE '2019-08-31')) AS e
    FROM assignments WHERE assignment_type IN ('PM', 'PP') AND start_dt <= DATE '2019-08-31'
  )
), tn AS (
  SELECT t.*, s.report_name AS officer_name FROM t LEFT JOIN staff_officers s ON s.officer_id = t.officer_id
    AND s.start_dt <= DATE '2019-08-31' AND (s.stop_dt IS NULL OR s.stop_dt >= DATE '2019-08-31')
)
SELECT prospect_id, officer_id, start_dt, stop_dt, months_assigned, months_since, is_current, officer_name FROM tn
