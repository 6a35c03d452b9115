-- Major-gift prospect flags per household at 2019.
WITH prog AS (
  SELECT *, (year(coalesce(start_date, date_added)) + CASE WHEN month(coalesce(start_date, date_added)) >= 9 THEN 1 ELSE 0 END) AS start_fy,
    coalesce((year(stop_date) + CASE WHEN month(stop_date) >= 9 THEN 1 ELSE 0 END), CASE WHEN active_ind = 'N' THEN (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END) END) AS stop_fy
  FROM prospect_programs
)
SELECT c.household_id, 'Y' AS prospect_any,
  CASE WHEN bool_or(p.stop_fy IS NULL OR p.stop_fy > 2019) THEN 'Y' END AS prospect_active
FROM prog p JOIN constituents c ON c.id_number = p.id_number
WHERE p.program_code = 'KM' AND p.start_fy <= 2019
GROUP BY c.household_id
