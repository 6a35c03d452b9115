-- Committee service up to 2019, overall and for the school.
WITH k AS (
  SELECT c.household_id, e.*, coalesce((year((CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.start_dt, 1, 6) || CASE WHEN substr(e.start_dt, 7, 2) = '00' THEN '01' ELSE substr(e.start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.start_dt, 1, 6) || CASE WHEN substr(e.start_dt, 7, 2) = '00' THEN '01' ELSE substr(e.start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) = '00' THEN CAST(substr(e.start_dt, 1, 4) AS INTEGER) END, (year(e.date_added) + CASE WHEN month(e.date_added) >= 9 THEN 1 ELSE 0 END)) AS s, coalesce((year((CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.stop_dt, 1, 6) || CASE WHEN substr(e.stop_dt, 7, 2) = '00' THEN '01' ELSE substr(e.stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.stop_dt, 1, 6) || CASE WHEN substr(e.stop_dt, 7, 2) = '00' THEN '01' ELSE substr(e.stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) = '00' THEN CAST(substr(e.stop_dt, 1, 4) AS INTEGER) END, (year(CASE WHEN e.status_code = 'C' THEN e.date_modified ELSE e.date_added END) + CASE WHEN month(CASE WHEN e.status_code = 'C' THEN e.date_modified ELSE e.date_added END) >= 9 THEN 1 ELSE 0 END)) AS f
  FROM engagements e JOIN constituents c ON c.id_number = e.id_number
  WHERE e.kind = 'committee' AND e.status_code IN ('C', 'F', 'A', 'U') AND e.role_code IS NOT NULL AND e.role_code NOT IN ('EF')
), g AS (
  SELECT *, coalesce(contains(lower(code_desc), 'school'), false) AS sch FROM k WHERE s <= 2019
), h AS (SELECT *, sch AND role_code IN ('B', 'C', 'CC', 'CL', 'DAL', 'E', 'I', 'P', 'PE', 'RGD', 'T', 'TA', 'TC', 'TF', 'TL', 'TN', 'TO', 'V') AS ldr FROM g)
SELECT household_id,
  count(DISTINCT code) AS committees, count(DISTINCT f) AS committee_years,
  count(DISTINCT CASE WHEN status_code = 'C' THEN code END) AS committees_active,
  count(DISTINCT CASE WHEN sch THEN code END) AS school_committees,
  count(DISTINCT CASE WHEN sch THEN f END) AS school_committee_years,
  count(DISTINCT CASE WHEN sch AND status_code = 'C' THEN code END) AS school_committees_active,
  count(DISTINCT CASE WHEN ldr THEN code END) AS committee_ldr,
  count(DISTINCT CASE WHEN ldr AND status_code = 'C' THEN code END) AS committee_ldr_active,
  count(CASE WHEN 2019 BETWEEN s AND f THEN 1 END) AS committees_tfy0,
  count(CASE WHEN 2018 BETWEEN s AND f THEN 1 END) AS committees_tfy1,
  count(CASE WHEN 2017 BETWEEN s AND f THEN 1 END) AS committees_tfy2,
  count(CASE WHEN 2016 BETWEEN s AND f THEN 1 END) AS committees_tfy3,
  count(CASE WHEN 2015 BETWEEN s AND f THEN 1 END) AS committees_tfy4
FROM h GROUP BY household_id
