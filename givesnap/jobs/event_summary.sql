-- Events attended up to 2019 per household.
WITH a AS (
  SELECT DISTINCT c.household_id, r.event_id, coalesce((year(event_start) + CASE WHEN month(event_start) >= 9 THEN 1 ELSE 0 END), (year(event_stop) + CASE WHEN month(event_stop) >= 9 THEN 1 ELSE 0 END)) AS y,
    coalesce(contains(lower(r.event_name), 'school'), false) AS sch,
    coalesce(r.event_type = 'Reunion', false) OR coalesce(contains(lower(r.event_name), 'reunion'), false) AS reu
  FROM event_registrations r JOIN constituents c ON c.id_number = r.id_number
  WHERE r.master_event_id IS NULL AND r.participation_status_code IN (' ', 'P', 'A')
), b AS (SELECT * FROM a WHERE y <= 2019)
SELECT household_id, count(*) AS events_attended, count(*) AS events_yrs,
  count(CASE WHEN sch THEN 1 END) AS school_events,
  count(DISTINCT CASE WHEN sch AND reu THEN y END) AS reunion_yrs,
  count(CASE WHEN y = 2019 THEN 1 END) AS events_tfy0, count(CASE WHEN y = 2018 THEN 1 END) AS events_tfy1, count(CASE WHEN y = 2017 THEN 1 END) AS events_tfy2, count(CASE WHEN y = 2016 THEN 1 END) AS events_tfy3, count(CASE WHEN y = 2015 THEN 1 END) AS events_tfy4
FROM b GROUP BY household_id
