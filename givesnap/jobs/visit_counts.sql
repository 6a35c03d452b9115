-- Visit days and visitors per household and lag year.
SELECT c.household_id, CAST(2019 - (year(r.contact_date) + CASE WHEN month(r.contact_date) >= 9 THEN 1 ELSE 0 END) AS INTEGER) AS lag, count(DISTINCT CAST(r.contact_date AS DATE)) AS visits,
  count(DISTINCT r.author_id) AS visitors
FROM contact_reports r JOIN constituents c ON c.id_number = r.id_number
WHERE r.contact_type = 'V' AND (year(r.contact_date) + CASE WHEN month(r.contact_date) >= 9 THEN 1 ELSE 0 END) BETWEEN 2015 AND 2019
GROUP BY 1, 2
