-- Failing constituent rows with reasons.
WITH c AS (SELECT DISTINCT * FROM constituents), r AS (
  SELECT id_number, list_sort(list_filter([
    CASE WHEN birth_dt IS NOT NULL AND (NOT regexp_full_match(birth_dt, '[0-9]{8}')
      OR TRY_CAST(substr(birth_dt, 5, 2) AS INTEGER) > 12 OR TRY_CAST(substr(birth_dt, 7, 2) AS INTEGER) > 31)
      THEN 'bad_birth_dt' END,
    CASE WHEN first_year IS NOT NULL AND NOT regexp_full_match(trim(first_year), '[0-9]{4}') THEN 'bad_first_year' END,
    CASE WHEN household_id IS NULL THEN 'no_household' END], lambda x: x IS NOT NULL)) AS reasons
  FROM c
)
SELECT id_number, reasons FROM r WHERE len(reasons) > 0
