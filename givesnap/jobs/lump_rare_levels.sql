-- City levels seen fewer than 30 times become Other.
WITH c AS (SELECT id_number, coalesce(household_city, 'Missing') AS lv FROM constituents),
n AS (SELECT lv, count(*) AS k FROM c GROUP BY lv)
SELECT c.id_number, CASE WHEN n.k >= 30 THEN c.lv ELSE 'Other' END AS level FROM c JOIN n ON n.lv = c.lv
