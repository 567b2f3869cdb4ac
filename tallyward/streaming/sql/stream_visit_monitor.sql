-- Each visit under the Mondays among its own day and the 27 before.
SELECT
    period_start,
    department,
    count(*) AS total_encounters,
    count(*) - count(provider_id) AS missing_provider,
    (100 * count(*) FILTER (show_status = 'No Show') / count(*))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate
FROM (SELECT *, visit_date - unnest(range(28))::INT AS period_start FROM encounters)
WHERE isodow(period_start) = 1
GROUP BY ALL
