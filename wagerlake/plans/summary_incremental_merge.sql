-- Month-to-date totals after folding every day: equal to the monthly totals per player.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', bet_time) AS DATE)) AS DATE) AS summary_month,
       player_name,
       currency,
       CAST(sum(bet_amount) AS DECIMAL(20,6)) AS bet_amount,
       CAST(sum(win_amount) AS DECIMAL(20,6)) AS win_amount,
       timezone('UTC', max(bet_time)) AS last_bet_time
FROM wager_set
WHERE player_name IS NOT NULL
GROUP BY 1, 2, 3
