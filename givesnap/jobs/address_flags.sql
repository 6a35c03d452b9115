-- Active address types per household at the end of 2019.
WITH act AS (
  SELECT id_number, type_code FROM (
    SELECT id_number, type_code, coalesce((year((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(start_dt, '[0-9]{8}') AND substr(start_dt, 1, 4) <> '0000' AND substr(start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(start_dt, 1, 6) || CASE WHEN substr(start_dt, 7, 2) = '00' THEN '01' ELSE substr(start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_added) + CASE WHEN month(date_added) >= 9 THEN 1 ELSE 0 END)) AS s,
      CASE WHEN status_code IS NULL OR status_code IN ('A', 'K') THEN NULL ELSE coalesce((year((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(stop_dt, '[0-9]{8}') AND substr(stop_dt, 1, 4) <> '0000' AND substr(stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(stop_dt, 1, 6) || CASE WHEN substr(stop_dt, 7, 2) = '00' THEN '01' ELSE substr(stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END)) END AS e
    FROM contact_points WHERE channel = 'address'
  ) WHERE s <= 2019 AND (e IS NULL OR e > 2019)
), hh AS (
  SELECT c.household_id, a.type_code FROM constituents c
  LEFT JOIN (SELECT * FROM act WHERE type_code IN ('H', 'B', 'AH', 'AB', 'S')) a ON a.id_number = c.id_number
)
SELECT household_id,
  CASE WHEN count(type_code) > 0 THEN array_to_string(list_sort(list_distinct(list(type_code))), '; ') END AS addr_types,
  CASE WHEN bool_or(coalesce(contains(type_code, 'H'), false)) THEN 'Y' ELSE 'N' END AS has_home_addr,
  CASE WHEN bool_or(coalesce(type_code = 'AH', false)) THEN 'Y' ELSE 'N' END AS has_alt_home_addr,
  CASE WHEN bool_or(coalesce(contains(type_code, 'B'), false)) THEN 'Y' ELSE 'N' END AS has_bus_addr,
  CASE WHEN bool_or(coalesce(type_code = 'S', false)) THEN 'Y' ELSE 'N' END AS has_seasonal_addr
FROM hh GROUP BY household_id
