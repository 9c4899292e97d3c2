WITH visits AS (
    SELECT user_id, day,
        date_trunc('month', min(day) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM last_orders WHERE user_id IS NOT NULL AND day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
