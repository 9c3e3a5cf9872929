SELECT transaction_id, rate, (amount::DECIMAL(20, 2) * rate)::DECIMAL(38, 8) AS value_kzt
FROM bank_transactions LEFT JOIN {kzt_rates} USING (currency)
