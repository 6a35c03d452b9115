-- Households linked to prospect records open at 2019.
WITH prog AS (
  SELECT *, (year(coalesce(start_date, date_added)) + CASE WHEN month(coalesce(start_date, date_added)) >= 9 THEN 1 ELSE 0 END) AS start_fy,
    coalesce((year(stop_date) + CASE WHEN month(stop_date) >= 9 THEN 1 ELSE 0 END), CASE WHEN active_ind = 'N' THEN (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END) END) AS stop_fy
  FROM prospect_programs
), bridge AS (
  SELECT DISTINCT c.household_id, p.prospect_id FROM prog p JOIN constituents c ON c.id_number = p.id_number
  WHERE p.start_fy <= 2019 AND (p.stop_fy IS NULL OR p.stop_fy > 2019)
)
SELECT household_id, prospect_id FROM bridge
