-- Bets with the member id, affiliate and currency of the member with the exact login.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT w.bet_id, m.id AS member_id, m.affiliate_id, w.player_name AS login_name, m.currency
FROM wager_set w JOIN members m ON m.login_name = w.player_name
WHERE m.currency IS NOT NULL
