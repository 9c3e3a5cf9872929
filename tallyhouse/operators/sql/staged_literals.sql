-- Every declared literal of every staged row, with its fault or its value as text.
SELECT
    seq,
    target,
    op,
    column_name,
    round(try_cast(literal AS DECIMAL(38, 12)), 2) AS number,
    CASE
        WHEN type = 'text' THEN if(length(rtrim(literal, ' ')) > size, 'too_long', NULL)
        WHEN type = 'boolean' THEN if(lower(literal) IN ('true', 'false'), NULL, 'bad_literal')
        WHEN type = 'date'
            THEN if(length(literal) = 10 AND try_cast(literal AS DATE)::TEXT = literal, NULL, 'bad_literal')
        WHEN NOT regexp_full_match(literal, if(type = 'integer', '-?[0-9]+', '-?[0-9]+(\.[0-9]+)?')) THEN 'bad_literal'
        WHEN number IS NULL OR number >= size OR number < -size OR (type = 'cents' AND number = -size)
            THEN 'out_of_range'
    END AS kind,
    CASE
        WHEN type = 'cents' THEN number::TEXT
        WHEN type = 'text' AND size IS NOT NULL THEN left(literal, size::INT)
        ELSE literal
    END AS converted
FROM (
    SELECT *, json_extract_string(object, '$.' || column_name) AS literal
    FROM {staged_objects} JOIN {declared_columns} USING (target)
)
WHERE literal IS NOT NULL
