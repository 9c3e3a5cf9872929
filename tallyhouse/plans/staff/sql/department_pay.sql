SELECT department, count(*) AS num_employees, sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM employees
GROUP BY ALL
