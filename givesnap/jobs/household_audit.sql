-- Distribution of members and primaries per household.
WITH h AS (
  SELECT household_id, count(*) AS members, count(CASE WHEN id_number = household_id THEN 1 END) AS primaries
  FROM constituents GROUP BY household_id
), l AS (
  SELECT 'members' AS measure, members AS v FROM h UNION ALL SELECT 'primaries', primaries FROM h
)
SELECT measure, CAST(min(v) AS DOUBLE) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  avg(v) AS mean, quantile_cont(v, 0.75) AS q3, CAST(max(v) AS DOUBLE) AS max
FROM l GROUP BY measure
