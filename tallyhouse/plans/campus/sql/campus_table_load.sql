SELECT
    seq,
    value['enrollment_id']::BIGINT AS enrollment_id,
    value['student_id']::BIGINT AS student_id,
    value['course_code'] AS course_code,
    value['semester'] AS semester
FROM {staged_rows} ANTI JOIN {enrollment_unique_check} USING (seq)
WHERE target = 'course_enrollments' AND op = 'insert' AND readable
