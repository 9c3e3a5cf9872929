SELECT
    row_number() OVER (ORDER BY seq) AS student_id,
    seq,
    value['first_name'] AS first_name,
    value['middle_name'] AS middle_name,
    value['last_name'] AS last_name,
    value['email'] AS email,
    value['phone'] AS phone,
    value['date_of_birth']::DATE AS date_of_birth,
    value['enrollment_date']::DATE AS enrollment_date,
    if('gpa' IN named, value['gpa'], '0')::DECIMAL(4, 2) AS gpa,
    if('student_status' IN named, value['student_status'], 'ACTIVE') AS student_status,
    value['is_active']::BOOLEAN AS is_active,
    value['graduation_year']::SMALLINT AS graduation_year,
    value['advisor_id']::BIGINT AS advisor_id
FROM {staged_rows}
WHERE target = 'students' AND op = 'insert' AND readable
