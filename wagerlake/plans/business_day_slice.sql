-- Commission day, reward day and UTC day of every bet, cut at 16:00 UTC.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT bet_id, timezone('UTC', bet_time) AS bet_time,
       CAST(timezone('UTC', bet_time) - INTERVAL 16 HOUR AS DATE) AS commission_day,
       CAST(timezone('UTC', bet_time) + INTERVAL 8 HOUR AS DATE) AS reward_day,
       CAST(timezone('UTC', bet_time) AS DATE) AS utc_day
FROM wager_set
