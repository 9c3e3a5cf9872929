-- DuckDB upper-cases letter by letter; Unicode's default turns a sharp s into two letters.
SELECT
    emp_id,
    full_name,
    upper(replace(full_name, 'ß', 'SS')) AS name_upper,
    length(last_name)::INT AS last_name_length,
    ifnull(email, 'No email provided') AS email_display,
    ifnull(left(email, 3), '') AS email_first3
FROM {named_employees}
