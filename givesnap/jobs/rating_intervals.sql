-- Validity intervals of research and overall ratings.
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
)
SELECT evaluation_id, subject, evaluation_type, start, stop, lower_bound FROM ri
