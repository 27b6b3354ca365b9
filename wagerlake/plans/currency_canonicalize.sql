-- House currency of every bet and whether the reward jobs keep it.
WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
)
SELECT bet_id,
       CASE currency WHEN 'CNY' THEN 'RMB' WHEN 'VND2' THEN 'VND' WHEN 'VN2' THEN 'VND' ELSE currency END AS currency,
       coalesce(CASE currency WHEN 'CNY' THEN 'RMB' WHEN 'VND2' THEN 'VND' WHEN 'VN2' THEN 'VND' ELSE currency END = 'THB', false) AS reward_kept
FROM wager_set
