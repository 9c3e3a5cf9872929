-- Every staged row once. `value` maps columns to converted text, and is null for an unreadable row.
SELECT
    seq, statement_id, op, target,
    object IS NOT NULL AND faults IS DISTINCT FROM true AS readable,
    json_keys(object) AS named,
    if(readable, literals, NULL) AS value
FROM {staged_objects}
LEFT JOIN (
    SELECT seq, count(kind) > 0 AS faults, map_from_entries(list((column_name, converted))) AS literals
    FROM {staged_literals}
    GROUP BY seq
) USING (seq)
