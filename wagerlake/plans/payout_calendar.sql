-- Payout frequencies due on each date of the first quarter of 2024, if it has wagers.
WITH span AS (
    SELECT greatest(CAST(date_trunc('quarter', min(timezone('UTC', bet_time))) AS DATE), DATE '2024-01-01') AS a,
           least(CAST(date_trunc('quarter', max(timezone('UTC', bet_time))) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), DATE '2024-03-31') AS b
    FROM pgsoft_wager
),
days AS (
    SELECT CAST(d AS DATE) AS d FROM span, generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT d AS run_date, 'weekly' AS frequency, d - 7 AS period_start, d AS period_end,
       d - 14 AS previous_start, d - 7 AS previous_end
FROM days WHERE isodow(d) = 1
UNION ALL
SELECT d, 'monthly', CAST(d - INTERVAL 1 MONTH AS DATE), d,
       CAST(d - INTERVAL 2 MONTH AS DATE), CAST(d - INTERVAL 1 MONTH AS DATE)
FROM days WHERE day(d) = 1
UNION ALL
SELECT d, 'bi_monthly', CAST(date_trunc('month', d) AS DATE), d,
       CAST(date_trunc('month', d) - INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE), CAST(date_trunc('month', d) AS DATE)
FROM days WHERE day(d) = 15
UNION ALL
SELECT d, 'bi_monthly', CAST(d - INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE), d,
       CAST(d - INTERVAL 1 MONTH AS DATE), CAST(d - INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE)
FROM days WHERE day(d) = 1
