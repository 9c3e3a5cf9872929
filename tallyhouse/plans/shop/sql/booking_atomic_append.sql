SELECT
    statement_id,
    count(*) AS row_count,
    count(bad_seq) AS bad_rows,
    min(bad_seq) AS first_bad_seq,
    bad_rows = 0 AS appended
FROM {staged_objects}
LEFT JOIN (SELECT DISTINCT seq AS bad_seq FROM {check_rule_violations}) ON bad_seq = seq
WHERE op = 'insert' AND target = 'bookings'
GROUP BY statement_id
