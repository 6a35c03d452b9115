-- One row per constituent with household and biography.
SELECT id_number, household_id, report_name, record_status_code, person_or_org, degrees_concat, program_group,
  household_city, household_country, CASE WHEN id_number = household_id THEN 'Y' ELSE 'N' END AS hh_primary,
  CASE WHEN regexp_full_match(trim(first_year), '[0-9]+') THEN TRY_CAST(trim(first_year) AS INTEGER) END AS first_year_num
FROM constituents
