-- Speaker, featured, recruiter and ticket activity up to 2019.
WITH k AS (
  SELECT c.household_id, e.*, coalesce((year((CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.start_dt, 1, 6) || CASE WHEN substr(e.start_dt, 7, 2) = '00' THEN '01' ELSE substr(e.start_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.start_dt, 1, 6) || CASE WHEN substr(e.start_dt, 7, 2) = '00' THEN '01' ELSE substr(e.start_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(e.start_dt, '[0-9]{8}') AND substr(e.start_dt, 1, 4) <> '0000' AND substr(e.start_dt, 5, 2) = '00' THEN CAST(substr(e.start_dt, 1, 4) AS INTEGER) END, (year(e.date_added) + CASE WHEN month(e.date_added) >= 9 THEN 1 ELSE 0 END)) AS s, coalesce((year((CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.stop_dt, 1, 6) || CASE WHEN substr(e.stop_dt, 7, 2) = '00' THEN '01' ELSE substr(e.stop_dt, 7, 2) END, '%Y%m%d') END)) + CASE WHEN month((CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) BETWEEN '01' AND '12' THEN try_strptime(substr(e.stop_dt, 1, 6) || CASE WHEN substr(e.stop_dt, 7, 2) = '00' THEN '01' ELSE substr(e.stop_dt, 7, 2) END, '%Y%m%d') END)) >= 9 THEN 1 ELSE 0 END), CASE WHEN regexp_full_match(e.stop_dt, '[0-9]{8}') AND substr(e.stop_dt, 1, 4) <> '0000' AND substr(e.stop_dt, 5, 2) = '00' THEN CAST(substr(e.stop_dt, 1, 4) AS INTEGER) END, (year(e.date_added) + CASE WHEN month(e.date_added) >= 9 THEN 1 ELSE 0 END)) AS f
  FROM engagements e JOIN constituents c ON c.id_number = e.id_number
  WHERE e.kind = 'activity' 
), g AS (SELECT * FROM k WHERE s <= 2019)
SELECT household_id,
  count(DISTINCT CASE WHEN code = 'KSP' THEN f END) AS speaker_yrs,
  count(DISTINCT CASE WHEN code = 'KCF' THEN f END) AS featured_yrs,
  count(DISTINCT CASE WHEN code = 'KCR' THEN f END) AS recruiter_yrs,
  count(CASE WHEN code = 'KSP' THEN 1 END) AS speaker_times,
  count(CASE WHEN code = 'KCF' THEN 1 END) AS featured_times,
  count(CASE WHEN code = 'KCR' THEN 1 END) AS recruiter_times,
  count(DISTINCT CASE WHEN code IN ('BBSEA', 'FBSEA') THEN f END) AS ticket_yrs,
  CAST(max(CASE WHEN code IN ('BBSEA', 'FBSEA') THEN f END) AS INTEGER) AS ticket_last,
  count(CASE WHEN 2019 BETWEEN s AND f THEN 1 END) AS activities_tfy0,
  count(CASE WHEN 2018 BETWEEN s AND f THEN 1 END) AS activities_tfy1,
  count(CASE WHEN 2017 BETWEEN s AND f THEN 1 END) AS activities_tfy2,
  count(CASE WHEN 2016 BETWEEN s AND f THEN 1 END) AS activities_tfy3,
  count(CASE WHEN 2015 BETWEEN s AND f THEN 1 END) AS activities_tfy4
FROM g GROUP BY household_id
