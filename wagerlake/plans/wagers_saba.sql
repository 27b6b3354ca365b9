-- Sports tickets in the shared schema under the saba rules, both profiles.
WITH tickets AS (
    SELECT s.*, m.currency AS member_currency,
           coalesce(coalesce(
        (odds_type = 1 AND (odds BETWEEN -0.99 AND -0.1 OR odds BETWEEN 0.65 AND 1))
        OR (odds_type = 2 AND odds >= 0.65)
        OR (odds_type = 3 AND odds >= 1.65)
        OR (odds_type = 4 AND (odds BETWEEN -1.54 AND -0.1 OR odds BETWEEN 1 AND 9))
        OR (odds_type = 5 AND (odds BETWEEN -154 AND -10 OR odds BETWEEN 100 AND 900)), false)
               AND ticket_status NOT IN ('waiting', 'running') AND winlost_amount <> 0, false) AS gate
    FROM saba_wager s JOIN members m ON m.login_name = s.vendor_member_id
    WHERE m.currency IS NOT NULL
),
staked AS (
    SELECT *, CAST(CASE WHEN gate THEN stake END AS DECIMAL(20,6)) AS gated_stake FROM tickets
)
SELECT 'saba' AS product, 'commission' AS profile, CAST(trans_id AS VARCHAR) AS bet_id,
       timezone('UTC', transaction_time) AS bet_time, vendor_member_id AS login_name,
       member_currency AS currency, gated_stake AS stake, CAST(winlost_amount AS DECIMAL(20,6)) AS win_loss
FROM staked
UNION ALL
SELECT 'saba', 'reward', CAST(trans_id AS VARCHAR), timezone('UTC', transaction_time), vendor_member_id,
       member_currency, CAST(gated_stake AS DECIMAL(20,6)), CAST(NULL AS DECIMAL(20,6))
FROM staked
