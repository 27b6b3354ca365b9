-- February totals per monthly affiliate and currency stacked with the carry-over from January;
-- an affiliate with only a carry-over still gets a row. No fees or adjustments in these tables.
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
terms AS (
    SELECT affiliate_id,
           CAST(coalesce(commission_tier1, 28) AS DECIMAL(12,6)) AS r1,
           CAST(coalesce(commission_tier2, 38) AS DECIMAL(12,6)) AS r2,
           CAST(coalesce(commission_tier3, 48) AS DECIMAL(12,6)) AS r3,
           coalesce(min_active_player, 5) AS min_active_player
    FROM affiliate_account WHERE payout_frequency = 'monthly'
),
counts AS (SELECT affiliate_id, count(*) AS total_members FROM members WHERE affiliate_id > 0 GROUP BY 1),
tot_jan AS (
    SELECT affiliate_id, currency,
           CAST(-sum(win_loss) AS DECIMAL(20,6)) AS cwl_local,
           CAST(count(*) AS INTEGER) AS tms
    FROM (SELECT affiliate_id, member_id, member_name, currency, sum(win_loss) AS win_loss
          FROM daily
          WHERE business_date >= DATE '2024-01-01' AND business_date < DATE '2024-02-01'
            AND affiliate_id IN (SELECT affiliate_id FROM terms)
          GROUP BY ALL)
    GROUP BY 1, 2
),
carry_jan AS (
    SELECT affiliate_id, currency, CAST(0 AS DECIMAL(20,6)) AS prev FROM tot_jan WHERE false
),
led_jan AS (
    SELECT coalesce(a.affiliate_id, b.affiliate_id) AS affiliate_id, coalesce(a.currency, b.currency) AS currency,
           coalesce(a.cwl_local, 0) AS cwl_local, coalesce(a.tms, 0) AS tms,
           CAST(coalesce(b.prev, 0) AS DECIMAL(20,6)) AS prev
    FROM tot_jan a FULL OUTER JOIN carry_jan b ON a.affiliate_id = b.affiliate_id AND a.currency = b.currency
),
net_jan AS (
    SELECT *, CAST(cwl - greatest(CAST(cwl * 0.02 AS DECIMAL(20,6)), 0) AS DECIMAL(20,6)) AS n
    FROM (SELECT *, CAST(cwl_local * CAST(CASE upper(currency) WHEN 'VND' THEN 0.041 WHEN 'THB' THEN 0.028
              WHEN 'RMB' THEN 0.14 WHEN 'USD' THEN 1 ELSE 0 END AS DECIMAL(12,6)) AS DECIMAL(20,6)) AS cwl
          FROM led_jan)
),
amt_jan AS (
    SELECT l.*, t.min_active_player,
           CAST(CASE WHEN n < 10000 THEN n * r1 * 0.01
                     WHEN n < 100000 THEN 10000 * r1 * 0.01 + (n - 10000) * r2 * 0.01
                     ELSE 10000 * r1 * 0.01 + 90000 * r2 * 0.01 + (n - 110000) * r3 * 0.01 END AS DECIMAL(20,6)) AS total_amount
    FROM net_jan l JOIN terms t USING (affiliate_id)
),
dec_jan AS (
    SELECT DATE '2024-01-01' AS period_start, affiliate_id, currency, prev AS previous_settlement, total_amount,
           CASE WHEN tms < min_active_player THEN total_amount ELSE total_amount + prev END AS grand_total,
           CASE WHEN tms < min_active_player THEN prev
                WHEN total_amount + prev < 100 THEN total_amount + prev ELSE CAST(0 AS DECIMAL(20,6)) END AS rollover_next_month,
           CASE WHEN tms < min_active_player OR total_amount + prev < 100 THEN 2 ELSE 1 END AS commission_status
    FROM amt_jan
)
,
tot_feb AS (
    SELECT affiliate_id, currency,
           CAST(-sum(win_loss) AS DECIMAL(20,6)) AS cwl_local,
           CAST(count(*) AS INTEGER) AS tms
    FROM (SELECT affiliate_id, member_id, member_name, currency, sum(win_loss) AS win_loss
          FROM daily
          WHERE business_date >= DATE '2024-02-01' AND business_date < DATE '2024-03-01'
            AND affiliate_id IN (SELECT affiliate_id FROM terms)
          GROUP BY ALL)
    GROUP BY 1, 2
),
carry_feb AS (
    SELECT d.affiliate_id, d.currency, d.rollover_next_month AS prev
    FROM dec_jan d JOIN terms t USING (affiliate_id) LEFT JOIN counts c USING (affiliate_id)
    WHERE d.commission_status = 2 AND coalesce(c.total_members, 0) >= t.min_active_player
),
led_feb AS (
    SELECT coalesce(a.affiliate_id, b.affiliate_id) AS affiliate_id, coalesce(a.currency, b.currency) AS currency,
           coalesce(a.cwl_local, 0) AS cwl_local, coalesce(a.tms, 0) AS tms,
           CAST(coalesce(b.prev, 0) AS DECIMAL(20,6)) AS prev
    FROM tot_feb a FULL OUTER JOIN carry_feb b ON a.affiliate_id = b.affiliate_id AND a.currency = b.currency
),
net_feb AS (
    SELECT *, CAST(cwl - greatest(CAST(cwl * 0.02 AS DECIMAL(20,6)), 0) AS DECIMAL(20,6)) AS n
    FROM (SELECT *, CAST(cwl_local * CAST(CASE upper(currency) WHEN 'VND' THEN 0.041 WHEN 'THB' THEN 0.028
              WHEN 'RMB' THEN 0.14 WHEN 'USD' THEN 1 ELSE 0 END AS DECIMAL(12,6)) AS DECIMAL(20,6)) AS cwl
          FROM led_feb)
),
amt_feb AS (
    SELECT l.*, t.min_active_player,
           CAST(CASE WHEN n < 10000 THEN n * r1 * 0.01
                     WHEN n < 100000 THEN 10000 * r1 * 0.01 + (n - 10000) * r2 * 0.01
                     ELSE 10000 * r1 * 0.01 + 90000 * r2 * 0.01 + (n - 110000) * r3 * 0.01 END AS DECIMAL(20,6)) AS total_amount
    FROM net_feb l JOIN terms t USING (affiliate_id)
),
dec_feb AS (
    SELECT DATE '2024-02-01' AS period_start, affiliate_id, currency, prev AS previous_settlement, total_amount,
           CASE WHEN tms < min_active_player THEN total_amount ELSE total_amount + prev END AS grand_total,
           CASE WHEN tms < min_active_player THEN prev
                WHEN total_amount + prev < 100 THEN total_amount + prev ELSE CAST(0 AS DECIMAL(20,6)) END AS rollover_next_month,
           CASE WHEN tms < min_active_player OR total_amount + prev < 100 THEN 2 ELSE 1 END AS commission_status
    FROM amt_feb
)
,
tot_mar AS (
    SELECT affiliate_id, currency,
           CAST(-sum(win_loss) AS DECIMAL(20,6)) AS cwl_local,
           CAST(count(*) AS INTEGER) AS tms
    FROM (SELECT affiliate_id, member_id, member_name, currency, sum(win_loss) AS win_loss
          FROM daily
          WHERE business_date >= DATE '2024-03-01' AND business_date < DATE '2024-04-01'
            AND affiliate_id IN (SELECT affiliate_id FROM terms)
          GROUP BY ALL)
    GROUP BY 1, 2
),
carry_mar AS (
    SELECT d.affiliate_id, d.currency, d.rollover_next_month AS prev
    FROM dec_feb d JOIN terms t USING (affiliate_id) LEFT JOIN counts c USING (affiliate_id)
    WHERE d.commission_status = 2 AND coalesce(c.total_members, 0) >= t.min_active_player
),
led_mar AS (
    SELECT coalesce(a.affiliate_id, b.affiliate_id) AS affiliate_id, coalesce(a.currency, b.currency) AS currency,
           coalesce(a.cwl_local, 0) AS cwl_local, coalesce(a.tms, 0) AS tms,
           CAST(coalesce(b.prev, 0) AS DECIMAL(20,6)) AS prev
    FROM tot_mar a FULL OUTER JOIN carry_mar b ON a.affiliate_id = b.affiliate_id AND a.currency = b.currency
),
net_mar AS (
    SELECT *, CAST(cwl - greatest(CAST(cwl * 0.02 AS DECIMAL(20,6)), 0) AS DECIMAL(20,6)) AS n
    FROM (SELECT *, CAST(cwl_local * CAST(CASE upper(currency) WHEN 'VND' THEN 0.041 WHEN 'THB' THEN 0.028
              WHEN 'RMB' THEN 0.14 WHEN 'USD' THEN 1 ELSE 0 END AS DECIMAL(12,6)) AS DECIMAL(20,6)) AS cwl
          FROM led_mar)
),
amt_mar AS (
    SELECT l.*, t.min_active_player,
           CAST(CASE WHEN n < 10000 THEN n * r1 * 0.01
                     WHEN n < 100000 THEN 10000 * r1 * 0.01 + (n - 10000) * r2 * 0.01
                     ELSE 10000 * r1 * 0.01 + 90000 * r2 * 0.01 + (n - 110000) * r3 * 0.01 END AS DECIMAL(20,6)) AS total_amount
    FROM net_mar l JOIN terms t USING (affiliate_id)
),
dec_mar AS (
    SELECT DATE '2024-03-01' AS period_start, affiliate_id, currency, prev AS previous_settlement, total_amount,
           CASE WHEN tms < min_active_player THEN total_amount ELSE total_amount + prev END AS grand_total,
           CASE WHEN tms < min_active_player THEN prev
                WHEN total_amount + prev < 100 THEN total_amount + prev ELSE CAST(0 AS DECIMAL(20,6)) END AS rollover_next_month,
           CASE WHEN tms < min_active_player OR total_amount + prev < 100 THEN 2 ELSE 1 END AS commission_status
    FROM amt_mar
),
feb_members AS (
    SELECT affiliate_id, member_id, member_name, currency, sum(total_stake) AS total_stake, sum(win_loss) AS win_loss
    FROM daily
    WHERE business_date >= DATE '2024-02-01' AND business_date < DATE '2024-03-01'
      AND affiliate_id IN (SELECT affiliate_id FROM terms)
    GROUP BY ALL
),
feb_totals AS (
    SELECT affiliate_id, currency, CAST(sum(total_stake) AS DECIMAL(20,6)) AS total_stake,
           CAST(-sum(win_loss) AS DECIMAL(20,6)) AS cwl_local, CAST(count(*) AS INTEGER) AS tms,
           CAST(CASE upper(currency) WHEN 'VND' THEN 0.041 WHEN 'THB' THEN 0.028 WHEN 'RMB' THEN 0.14
                                     WHEN 'USD' THEN 1 ELSE 0 END AS DECIMAL(12,6)) AS usd_rate
    FROM feb_members
    GROUP BY 1, 2
)
SELECT coalesce(a.affiliate_id, b.affiliate_id) AS affiliate_id, coalesce(a.currency, b.currency) AS currency,
       CAST(coalesce(a.total_stake, 0) AS DECIMAL(20,6)) AS total_stake,
       CAST(coalesce(CAST(a.cwl_local * a.usd_rate AS DECIMAL(20,6)), 0) AS DECIMAL(20,6)) AS company_win_loss,
       CAST(0 AS DECIMAL(20,6)) AS expenses, CAST(0 AS DECIMAL(20,6)) AS other_fee,
       CAST(coalesce(a.tms, 0) AS INTEGER) AS total_members_stake, CAST(0 AS DECIMAL(20,6)) AS total_adjustment,
       CAST(coalesce(b.prev, 0) AS DECIMAL(20,6)) AS previous_settlement
FROM feb_totals a FULL OUTER JOIN carry_feb b ON a.affiliate_id = b.affiliate_id AND a.currency = b.currency
