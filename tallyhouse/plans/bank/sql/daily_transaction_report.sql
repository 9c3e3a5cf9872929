SELECT day, type, count(*) AS ops, sum(kzt) AS total_kzt, total_kzt::DOUBLE / count(kzt) AS avg_kzt
FROM (SELECT *, CAST(created_at AS DATE) AS day, amount_kzt AS kzt FROM bank_transactions)
WHERE status = 'completed'
GROUP BY day, type
