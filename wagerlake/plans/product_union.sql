-- All built-in products stacked in the shared schema.
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
SELECT 'sabacv' AS product, 'commission' AS profile, CAST(trans_id AS VARCHAR) AS bet_id,
       timezone('UTC', transaction_time) AS bet_time, vendor_member_id AS login_name,
       member_currency AS currency, gated_stake AS stake, CAST(CASE WHEN gated_stake > 0 THEN winlost_amount ELSE 0 END AS DECIMAL(20,6)) AS win_loss
FROM staked
UNION ALL
SELECT 'sabacv', 'reward', CAST(trans_id AS VARCHAR), timezone('UTC', transaction_time), vendor_member_id,
       member_currency, CAST(gated_stake AS DECIMAL(20,6)), CAST(NULL AS DECIMAL(20,6))
FROM staked
)
UNION ALL
SELECT * FROM (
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
SELECT 'sabanumbergames' AS product, 'commission' AS profile, CAST(trans_id AS VARCHAR) AS bet_id,
       timezone('UTC', transaction_time) AS bet_time, vendor_member_id AS login_name,
       member_currency AS currency, gated_stake AS stake, CAST(CASE WHEN ticket_status IN ('waiting', 'running') THEN 0 ELSE winlost_amount END AS DECIMAL(20,6)) AS win_loss
FROM staked
UNION ALL
SELECT 'sabanumbergames', 'reward', CAST(trans_id AS VARCHAR), timezone('UTC', transaction_time), vendor_member_id,
       member_currency, CAST(CASE WHEN winlost_amount <> 0 AND ticket_status <> 'waiting' THEN stake ELSE 0 END AS DECIMAL(20,6)), CAST(NULL AS DECIMAL(20,6))
FROM staked
)
UNION ALL
SELECT * FROM (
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
SELECT 'sabavirtualsport' AS product, 'commission' AS profile, CAST(trans_id AS VARCHAR) AS bet_id,
       timezone('UTC', transaction_time) AS bet_time, vendor_member_id AS login_name,
       member_currency AS currency, gated_stake AS stake, CAST(winlost_amount AS DECIMAL(20,6)) AS win_loss
FROM staked
UNION ALL
SELECT 'sabavirtualsport', 'reward', CAST(trans_id AS VARCHAR), timezone('UTC', transaction_time), vendor_member_id,
       member_currency, CAST(gated_stake AS DECIMAL(20,6)), CAST(NULL AS DECIMAL(20,6))
FROM staked
)
