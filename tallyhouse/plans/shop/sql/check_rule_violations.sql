WITH flagged AS (
    SELECT
        seq,
        target,
        NOT readable AS unreadable,
        value['num_guests']::INT NOT BETWEEN 1 AND 10 AS guest_range,
        value['check_out_date']::DATE <= value['check_in_date']::DATE AS stay_order,
        least(value['regular_price']::DECIMAL(18, 2), value['discount_price']::DECIMAL(18, 2)) <= 0
            OR value['discount_price']::DECIMAL(18, 2) >= value['regular_price']::DECIMAL(18, 2) AS valid_discount
    FROM {staged_rows}
    WHERE op = 'insert' AND target IN ('bookings', 'products_catalog')
)
SELECT seq, target, rule
FROM (UNPIVOT flagged ON unreadable, guest_range, stay_order, valid_discount INTO NAME rule VALUE broken)
WHERE broken
