-- Overall rating in force at the 2019 cutoff per household.
WITH ri AS (
  SELECT evaluation_id, subject, evaluation_type, start,
    CASE WHEN active_ind = 'Y' AND start = max(start) OVER (PARTITION BY subject) THEN last_day(DATE '2024-01-15')
      WHEN lead(start) OVER w IS NOT NULL THEN CAST(lead(start) OVER w - INTERVAL 1 DAY AS DATE)
      ELSE CAST(date_modified AS DATE) END AS stop,
    lower_bound, rating_desc, id_number, prospect_id
  FROM (
    SELECT *, coalesce(CAST(prospect_id AS VARCHAR), id_number) AS subject, CAST(evaluation_date AS DATE) AS start,
      CAST(CASE WHEN rating_code = '0' THEN 0
    WHEN regexp_extract(rating_desc, '([0-9]+(\.[0-9]+)?)', 1) = '' THEN NULL
    ELSE CAST(regexp_extract(rating_desc, '([0-9]+(\.[0-9]+)?)([A-Za-z]?)', 1) AS DECIMAL(18,2)) *
      CASE upper(regexp_extract(rating_desc, '([0-9]+(\.[0-9]+)?)([A-Za-z]?)', 3))
        WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END
  END AS DECIMAL(18,2)) AS lower_bound
    FROM evaluations WHERE evaluation_type IN ('PR', 'UR')
  )
  WINDOW w AS (PARTITION BY subject ORDER BY start, evaluation_type, rating_code NULLS LAST, evaluation_id)
), prog AS (
  SELECT *, (year(coalesce(start_date, date_added)) + CASE WHEN month(coalesce(start_date, date_added)) >= 9 THEN 1 ELSE 0 END) AS start_fy,
    coalesce((year(stop_date) + CASE WHEN month(stop_date) >= 9 THEN 1 ELSE 0 END), CASE WHEN active_ind = 'N' THEN (year(date_modified) + CASE WHEN month(date_modified) >= 9 THEN 1 ELSE 0 END) END) AS stop_fy
  FROM prospect_programs
), bridge AS (
  SELECT DISTINCT c.household_id, p.prospect_id FROM prog p JOIN constituents c ON c.id_number = p.id_number
  WHERE p.start_fy <= 2019 AND (p.stop_fy IS NULL OR p.stop_fy > 2019)
), x AS (
  SELECT b.household_id, ri.*, row_number() OVER (PARTITION BY b.household_id ORDER BY start DESC, stop DESC, lower_bound DESC NULLS LAST, rating_desc NULLS LAST, evaluation_id) AS rn
  FROM ri JOIN bridge b ON b.prospect_id = ri.prospect_id
  WHERE ri.evaluation_type = 'UR' AND ri.start <= DATE '2019-08-31' AND ri.stop >= DATE '2019-08-31'
)
SELECT household_id, rating_desc AS uor, lower_bound AS uor_lower_bound FROM x WHERE rn = 1
