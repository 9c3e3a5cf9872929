SELECT from_currency AS currency, rate FROM {fx_latest_rate} WHERE to_currency = 'KZT' AND rate IS NOT NULL
UNION
SELECT 'KZT', 1::DECIMAL(18, 6)
