-- Numeric profile of the raw wager rows and of the cleaned wager set.
WITH clean AS (SELECT * FROM pgsoft_wager QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1)
SELECT 'raw' AS stage, 'bet_amount' AS column_name, count(bet_amount) AS count, avg(CAST(bet_amount AS DOUBLE)) AS mean, stddev_samp(CAST(bet_amount AS DOUBLE)) AS stddev, min(CAST(bet_amount AS DOUBLE)) AS min, quantile_cont(CAST(bet_amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(bet_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(bet_amount AS DOUBLE), 0.75) AS p75, max(CAST(bet_amount AS DOUBLE)) AS max FROM pgsoft_wager
UNION ALL
SELECT 'raw' AS stage, 'win_amount' AS column_name, count(win_amount) AS count, avg(CAST(win_amount AS DOUBLE)) AS mean, stddev_samp(CAST(win_amount AS DOUBLE)) AS stddev, min(CAST(win_amount AS DOUBLE)) AS min, quantile_cont(CAST(win_amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(win_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(win_amount AS DOUBLE), 0.75) AS p75, max(CAST(win_amount AS DOUBLE)) AS max FROM pgsoft_wager
UNION ALL
SELECT 'raw' AS stage, 'balance_before' AS column_name, count(balance_before) AS count, avg(CAST(balance_before AS DOUBLE)) AS mean, stddev_samp(CAST(balance_before AS DOUBLE)) AS stddev, min(CAST(balance_before AS DOUBLE)) AS min, quantile_cont(CAST(balance_before AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(balance_before AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(balance_before AS DOUBLE), 0.75) AS p75, max(CAST(balance_before AS DOUBLE)) AS max FROM pgsoft_wager
UNION ALL
SELECT 'raw' AS stage, 'balance_after' AS column_name, count(balance_after) AS count, avg(CAST(balance_after AS DOUBLE)) AS mean, stddev_samp(CAST(balance_after AS DOUBLE)) AS stddev, min(CAST(balance_after AS DOUBLE)) AS min, quantile_cont(CAST(balance_after AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(balance_after AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(balance_after AS DOUBLE), 0.75) AS p75, max(CAST(balance_after AS DOUBLE)) AS max FROM pgsoft_wager
UNION ALL
SELECT 'clean' AS stage, 'bet_amount' AS column_name, count(bet_amount) AS count, avg(CAST(bet_amount AS DOUBLE)) AS mean, stddev_samp(CAST(bet_amount AS DOUBLE)) AS stddev, min(CAST(bet_amount AS DOUBLE)) AS min, quantile_cont(CAST(bet_amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(bet_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(bet_amount AS DOUBLE), 0.75) AS p75, max(CAST(bet_amount AS DOUBLE)) AS max FROM clean WHERE player_name IS NOT NULL
UNION ALL
SELECT 'clean' AS stage, 'win_amount' AS column_name, count(win_amount) AS count, avg(CAST(win_amount AS DOUBLE)) AS mean, stddev_samp(CAST(win_amount AS DOUBLE)) AS stddev, min(CAST(win_amount AS DOUBLE)) AS min, quantile_cont(CAST(win_amount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(win_amount AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(win_amount AS DOUBLE), 0.75) AS p75, max(CAST(win_amount AS DOUBLE)) AS max FROM clean WHERE player_name IS NOT NULL
UNION ALL
SELECT 'clean' AS stage, 'balance_before' AS column_name, count(balance_before) AS count, avg(CAST(balance_before AS DOUBLE)) AS mean, stddev_samp(CAST(balance_before AS DOUBLE)) AS stddev, min(CAST(balance_before AS DOUBLE)) AS min, quantile_cont(CAST(balance_before AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(balance_before AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(balance_before AS DOUBLE), 0.75) AS p75, max(CAST(balance_before AS DOUBLE)) AS max FROM clean WHERE player_name IS NOT NULL
UNION ALL
SELECT 'clean' AS stage, 'balance_after' AS column_name, count(balance_after) AS count, avg(CAST(balance_after AS DOUBLE)) AS mean, stddev_samp(CAST(balance_after AS DOUBLE)) AS stddev, min(CAST(balance_after AS DOUBLE)) AS min, quantile_cont(CAST(balance_after AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(balance_after AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(balance_after AS DOUBLE), 0.75) AS p75, max(CAST(balance_after AS DOUBLE)) AS max FROM clean WHERE player_name IS NOT NULL
