-- Households with a member holding a job or business address at the end of 2019.
WITH jobs AS (
  SELECT id_number, type_code FROM (
    SELECT id_number, type_code, coalesce((year((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_added) + CASE WHEN month(date_added) >= 9 THEN 1 ELSE 0 END)) AS s,
      CASE WHEN status_code IS NULL OR status_code IN ('C', 'D') THEN NULL ELSE coalesce((year((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END)) END AS e
    FROM contact_points WHERE channel = 'employment'
  ) WHERE s <= 2019 AND (e IS NULL OR e > 2019)
), addr AS (
  SELECT id_number, type_code FROM (
    SELECT id_number, type_code, coalesce((year((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_added) + CASE WHEN month(date_added) >= 9 THEN 1 ELSE 0 END)) AS s,
      CASE WHEN status_code IS NULL OR status_code IN ('A', 'K') THEN NULL ELSE coalesce((year((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END)) END AS e
    FROM contact_points WHERE channel = 'address'
  ) WHERE s <= 2019 AND (e IS NULL OR e > 2019)
), m AS (
  SELECT id_number FROM jobs WHERE type_code IN ('PE', 'PF', 'SE')
  UNION SELECT id_number FROM addr WHERE type_code IN ('B', 'AB')
)
SELECT DISTINCT c.household_id, 'Y' AS bus_is_employed FROM constituents c JOIN m ON m.id_number = c.id_number
