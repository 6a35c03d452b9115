-- Busiest member's contact reports by type before the 2019 cutoff.
WITH r AS (SELECT DISTINCT report_id, id_number, contact_type FROM contact_reports
  WHERE contact_date < TIMESTAMP '2019-08-31 00:00:00'),
m AS (
  SELECT id_number, count(CASE WHEN contact_type = 'V' THEN 1 END) AS v, count(CASE WHEN contact_type = 'P' THEN 1 END) AS p,
    count(CASE WHEN contact_type = 'E' THEN 1 END) AS e, count(CASE WHEN contact_type = 'M' THEN 1 END) AS ev
  FROM r GROUP BY id_number
)
SELECT c.household_id, coalesce(max(m.v), 0) AS visit_count, coalesce(max(m.p), 0) AS phone_count,
  coalesce(max(m.e), 0) AS email_count, coalesce(max(m.ev), 0) AS event_count
FROM constituents c LEFT JOIN m ON m.id_number = c.id_number GROUP BY c.household_id
