WITH codes AS (SELECT from_currency AS code FROM exchange_rates UNION SELECT to_currency FROM exchange_rates)
SELECT
    f.code AS from_currency,
    t.code AS to_currency,
    CASE WHEN f.code = t.code THEN 1 ELSE (
        SELECT first(rate ORDER BY valid_from DESC NULLS FIRST, rate_id DESC)
        FROM exchange_rates q
        WHERE q.from_currency = f.code AND q.to_currency = t.code
    ) END::DECIMAL(18, 6) AS rate
FROM codes f, codes t
