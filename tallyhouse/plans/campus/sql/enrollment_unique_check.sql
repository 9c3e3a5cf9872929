SELECT
    seq,
    value['student_id']::BIGINT AS student_id,
    value['course_code'] AS course_code,
    value['semester'] AS semester,
    min(seq) OVER (PARTITION BY student_id, course_code, semester) AS first_seq
FROM {staged_rows}
WHERE target = 'course_enrollments' AND op = 'insert'
    AND student_id IS NOT NULL AND course_code IS NOT NULL AND semester IS NOT NULL
QUALIFY seq > first_seq
