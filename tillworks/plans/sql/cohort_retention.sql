WITH members AS (
    SELECT
        *,
        strftime(registered_on, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM registrations
)
SELECT
    cohort,
    date_diff('month', registered_on, order_time::DATE)::INT AS months_since,
    cohort_size,
    count(DISTINCT client_id) AS active_clients,
    active_clients / cohort_size AS retention
FROM members
JOIN typed_sales USING (client_id)
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_size
