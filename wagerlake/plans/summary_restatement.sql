-- Rows of the daily summary that the wagers updated from 2024-03-01 on change.
WITH bets AS (
    SELECT *, update_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS early FROM pgsoft_wager
),
before_bets AS (
    SELECT * FROM bets WHERE early
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
),
after_bets AS (
    SELECT * FROM bets QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY row_version DESC, update_at DESC) = 1
),
old AS (
    SELECT CAST(timezone('UTC', bet_time) AS DATE) AS d, player_name AS p, currency AS c, sum(bet_amount) AS bet, sum(win_amount) AS win,
           max(bet_time) AS last, count(*) AS n
    FROM before_bets WHERE player_name IS NOT NULL GROUP BY ALL
),
new AS (
    SELECT CAST(timezone('UTC', bet_time) AS DATE) AS d, player_name AS p, currency AS c, sum(bet_amount) AS bet, sum(win_amount) AS win,
           max(bet_time) AS last, count(*) AS n
    FROM after_bets WHERE player_name IS NOT NULL GROUP BY ALL
)
SELECT coalesce(new.d, old.d) AS summary_date, coalesce(new.p, old.p) AS player_name, coalesce(new.c, old.c) AS currency,
       old.bet AS old_bet_amount, new.bet AS bet_amount, old.win AS old_win_amount, new.win AS win_amount,
       timezone('UTC', old.last) AS old_last_bet_time, timezone('UTC', new.last) AS last_bet_time,
       old.n AS old_wager_count, new.n AS wager_count
FROM new FULL JOIN old ON new.d = old.d AND new.p = old.p AND coalesce(new.c, '') = coalesce(old.c, '')
WHERE (old.bet, old.win, old.last, old.n) IS DISTINCT FROM (new.bet, new.win, new.last, new.n)
