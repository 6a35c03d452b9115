-- Contact records entered more than once.
SELECT id_number, channel, type_code, start_dt, count(*) AS records, min(record_id) AS keep_record_id
FROM contact_points GROUP BY id_number, channel, type_code, start_dt HAVING count(*) >= 2
