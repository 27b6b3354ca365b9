-- A user-registered product: cash slot bets with stake and win/loss, member currency.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT 'pgsoft_cash' AS product, 'commission' AS profile, CAST(w.bet_id AS VARCHAR) AS bet_id,
       timezone('UTC', w.bet_time) AS bet_time, w.player_name AS login_name, m.currency,
       CAST(w.bet_amount AS DECIMAL(20,6)) AS stake,
       CAST(w.win_amount - w.bet_amount AS DECIMAL(20,6)) AS win_loss
FROM wager_set w JOIN members m ON m.login_name = w.player_name
WHERE w.transaction_type = 1 AND m.currency IS NOT NULL
