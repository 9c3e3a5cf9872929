SELECT seq, column_name, kind
FROM (
    SELECT seq, target, op, column_name, kind FROM {staged_literals} WHERE kind IS NOT NULL
    UNION ALL
    SELECT seq, target, op, 'payload', 'bad_literal' FROM {staged_objects} WHERE object IS NULL
)
WHERE target = 'students' AND op = 'insert'
