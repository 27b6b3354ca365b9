-- Every slot wager row in the lake, with its year and quarter partition.
SELECT bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time, year(timezone('UTC', bet_time)) AS year, quarter(timezone('UTC', bet_time)) AS quarter
FROM pgsoft_wager
