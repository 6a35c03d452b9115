-- Email and phone days per household and lag year.
WITH hh AS (SELECT DISTINCT household_id FROM constituents), lags AS (SELECT unnest(range(0, 5)) AS lag),
d AS (
  SELECT c.household_id, 2019 - (year(r.contact_date) + CASE WHEN month(r.contact_date) >= 9 THEN 1 ELSE 0 END) AS lag,
    count(DISTINCT CASE WHEN r.contact_type = 'E' THEN CAST(r.contact_date AS DATE) END) AS e,
    count(DISTINCT CASE WHEN r.contact_type = 'P' THEN CAST(r.contact_date AS DATE) END) AS p
  FROM contact_reports r JOIN constituents c ON c.id_number = r.id_number
  WHERE (year(r.contact_date) + CASE WHEN month(r.contact_date) >= 9 THEN 1 ELSE 0 END) BETWEEN 2015 AND 2019 GROUP BY 1, 2
)
SELECT hh.household_id, CAST(lags.lag AS INTEGER) AS lag, coalesce(d.e, 0) AS email_days, coalesce(d.p, 0) AS phone_days
FROM hh CROSS JOIN lags LEFT JOIN d ON d.household_id = hh.household_id AND d.lag = lags.lag
