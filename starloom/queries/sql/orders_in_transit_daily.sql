WITH journeys AS (
    SELECT day, promised_days, promised_days + greatest(delay_minutes, 0) AS actual_days
    FROM last_orders LEFT JOIN last_delays USING (order_id)
    WHERE promised_days <= DATE '9999-12-31' - day
)
SELECT report_date, count(*) FILTER (day = report_date) AS placed,
    count(*) FILTER (report_date - day < actual_days) AS in_transit,
    count(*) FILTER (report_date - day BETWEEN promised_days AND actual_days - 1) AS overdue
FROM (SELECT DISTINCT day AS report_date FROM journeys)
JOIN journeys ON day <= report_date
GROUP BY report_date
