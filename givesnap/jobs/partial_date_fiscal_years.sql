-- Strict and lenient fiscal years of contact-point partial dates.
SELECT record_id,
  CAST(coalesce((year((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_added) + CASE WHEN month(date_added) >= 9 THEN 1 ELSE 0 END)) AS INTEGER) AS start_fy_strict,
  CAST(coalesce((year((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) = '00' THEN CAST(substr(start_dt, 1, 4) AS INTEGER) END, (year(date_added) + CASE WHEN month(date_added) >= 9 THEN 1 ELSE 0 END)) AS INTEGER) AS start_fy_lenient,
  CAST(coalesce((year((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END)) AS INTEGER) AS stop_fy_strict,
  CAST(coalesce((year((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) = '00' THEN CAST(substr(stop_dt, 1, 4) AS INTEGER) END, (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END)) AS INTEGER) AS stop_fy_lenient
FROM contact_points
