-- Registrations, attendances and households per fiscal year and event type.
SELECT CAST(coalesce((year(event_start) + CASE WHEN month(event_start) >= 9 THEN 1 ELSE 0 END), (year(event_stop) + CASE WHEN month(event_stop) >= 9 THEN 1 ELSE 0 END)) AS INTEGER) AS fiscal_year, r.event_type,
  count(DISTINCT r.registration_id) AS registrations,
  count(DISTINCT CASE WHEN r.participation_status_code IN (' ', 'P', 'A') THEN r.registration_id END) AS attended,
  count(DISTINCT CASE WHEN r.participation_status_code IN (' ', 'P', 'A') THEN c.household_id END) AS households
FROM event_registrations r LEFT JOIN constituents c ON c.id_number = r.id_number
WHERE coalesce((year(event_start) + CASE WHEN month(event_start) >= 9 THEN 1 ELSE 0 END), (year(event_stop) + CASE WHEN month(event_stop) >= 9 THEN 1 ELSE 0 END)) IS NOT NULL
GROUP BY 1, 2
