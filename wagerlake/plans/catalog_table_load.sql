-- The wager set in a catalog table partitioned by year_month.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT bet_id, player_name, currency, bet_amount, win_amount, row_version, timezone('UTC', bet_time) AS bet_time, CAST(year(timezone('UTC', bet_time)) * 100 + month(timezone('UTC', bet_time)) AS INTEGER) AS year_month FROM wager_set
