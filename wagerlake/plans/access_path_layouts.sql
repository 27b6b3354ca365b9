-- The three lookup copies of the wager set; the by-player copy leaves out rows without a player.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT 'by_id' AS layout, bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time FROM wager_set UNION ALL SELECT 'by_player', bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time FROM wager_set WHERE player_name IS NOT NULL UNION ALL SELECT 'by_month', bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time FROM wager_set
