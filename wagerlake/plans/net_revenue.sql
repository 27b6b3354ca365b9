-- Platform fee and net company revenue per affiliate and currency, January 2024.
WITH daily AS (WITH wager_set AS (
    SELECT * FROM pgsoft_wager
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
),
odds AS (
    SELECT *, coalesce(
        (odds_type = 1 AND (odds BETWEEN -0.99 AND -0.1 OR odds BETWEEN 0.65 AND 1))
        OR (odds_type = 2 AND odds >= 0.65)
        OR (odds_type = 3 AND odds >= 1.65)
        OR (odds_type = 4 AND (odds BETWEEN -1.54 AND -0.1 OR odds BETWEEN 1 AND 9))
        OR (odds_type = 5 AND (odds BETWEEN -154 AND -10 OR odds BETWEEN 100 AND 900)), false) AS ok
    FROM saba_wager
),
rows AS (
    SELECT 'pgsoft' AS product, bet_time, player_name AS login_name,
           CASE WHEN (CASE WHEN win_amount >= 0 THEN win_amount - bet_amount ELSE 0 END) <> 0
                THEN bet_amount ELSE 0 END AS stake,
           CASE WHEN win_amount >= 0 THEN win_amount - bet_amount ELSE 0 END AS win_loss
    FROM wager_set WHERE player_name IS NOT NULL
    UNION ALL
    SELECT 'saba', transaction_time, vendor_member_id,
           CASE WHEN coalesce(ok AND ticket_status NOT IN ('waiting', 'running') AND winlost_amount <> 0, false)
                THEN stake END,
           winlost_amount
    FROM odds
)
SELECT r.product,
       CAST(timezone('UTC', r.bet_time) - INTERVAL 16 HOUR AS DATE) AS business_date,
       m.affiliate_id, m.id AS member_id, m.login_name AS member_name, m.currency,
       CAST(coalesce(sum(r.stake), 0) AS DECIMAL(20,6)) AS total_stake,
       CAST(coalesce(sum(r.win_loss), 0) AS DECIMAL(20,6)) AS win_loss,
       count(*) AS total_count
FROM rows r JOIN members m ON m.login_name = r.login_name
WHERE m.affiliate_id > 0 AND m.currency IS NOT NULL
GROUP BY ALL),
totals AS (
    SELECT affiliate_id, currency,
           CAST(CASE upper(currency) WHEN 'VND' THEN 0.041 WHEN 'THB' THEN 0.028 WHEN 'RMB' THEN 0.14
                WHEN 'USD' THEN 1 ELSE 0 END AS DECIMAL(12,6)) AS usd_rate,
           CAST(sum(total_stake) AS DECIMAL(20,6)) AS total_stake,
           CAST(-sum(win_loss) AS DECIMAL(20,6)) AS cwl_local,
           CAST(count(*) AS INTEGER) AS total_members_stake
    FROM (SELECT affiliate_id, member_id, member_name, currency,
                 sum(total_stake) AS total_stake, sum(win_loss) AS win_loss
          FROM daily
          WHERE business_date >= DATE '2024-01-01' AND business_date < DATE '2024-02-01'
            AND affiliate_id IN (SELECT affiliate_id FROM affiliate_account WHERE payout_frequency = 'monthly')
          GROUP BY ALL)
    GROUP BY 1, 2, 3
),
usd AS (
    SELECT affiliate_id, currency, usd_rate, total_stake,
           CAST(cwl_local * usd_rate AS DECIMAL(20,6)) AS company_win_loss,
           CAST(0 AS DECIMAL(20,6)) AS expenses, CAST(0 AS DECIMAL(20,6)) AS other_fee,
           total_members_stake
    FROM totals
),
net AS (
    SELECT *, CAST(company_win_loss * 0.02 AS DECIMAL(20,6)) AS platform_fee,
           CAST(company_win_loss - expenses - other_fee
                - greatest(CAST(company_win_loss * 0.02 AS DECIMAL(20,6)), 0) AS DECIMAL(20,6)) AS net_company_win_loss
    FROM usd
)
SELECT affiliate_id, currency, usd_rate, company_win_loss, platform_fee, net_company_win_loss FROM net
