-- Slot wagers in the shared schema under the commission and the reward rules.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
),
bets AS (
    SELECT *,
           CASE WHEN win_amount >= 0 THEN win_amount - bet_amount ELSE 0 END AS c_win_loss
    FROM wager_set WHERE player_name IS NOT NULL
)
SELECT 'pgsoft' AS product, 'commission' AS profile, CAST(b.bet_id AS VARCHAR) AS bet_id,
       timezone('UTC', b.bet_time) AS bet_time, b.player_name AS login_name, m.currency,
       CAST(CASE WHEN c_win_loss <> 0 THEN bet_amount ELSE 0 END AS DECIMAL(20,6)) AS stake,
       CAST(c_win_loss AS DECIMAL(20,6)) AS win_loss
FROM bets b JOIN members m ON m.login_name = b.player_name
WHERE m.currency IS NOT NULL
UNION ALL
SELECT 'pgsoft', 'reward', CAST(bet_id AS VARCHAR), timezone('UTC', bet_time), player_name,
       CASE WHEN currency = 'CNY' THEN 'RMB' ELSE currency END,
       CAST(CASE WHEN win_amount >= 0 THEN bet_amount ELSE 0 END AS DECIMAL(20,6)),
       CAST(NULL AS DECIMAL(20,6))
FROM bets
