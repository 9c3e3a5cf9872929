WITH daily AS (FROM {daily_transaction_report} WHERE day IS NOT NULL AND total_kzt IS NOT NULL)
SELECT
    d.day,
    d.type,
    d.total_kzt,
    sum(d.total_kzt) OVER (PARTITION BY d.type ORDER BY d.day) AS running_kzt,
    p.total_kzt AS previous_kzt,
    d.total_kzt::DOUBLE / nullif(p.total_kzt, 0)::DOUBLE AS growth
FROM daily d LEFT JOIN daily p ON p.type IS NOT DISTINCT FROM d.type AND p.day = d.day - 1
