SELECT accounts.*, (balance::DECIMAL(20, 2) * rate)::DECIMAL(38, 8) AS balance_kzt
FROM accounts LEFT JOIN {kzt_rates} USING (currency)
