-- Lake rows with bet_time in [2024-02-10, 2024-03-05) UTC.
SELECT bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time FROM pgsoft_wager
WHERE timezone('UTC', bet_time) >= TIMESTAMP '2024-02-10 00:00:00' AND timezone('UTC', bet_time) < TIMESTAMP '2024-03-05 00:00:00'
