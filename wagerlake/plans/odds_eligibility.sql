-- Whether each sports ticket's odds qualify under its odds style.
SELECT trans_id, odds_type, odds,
       coalesce(
        (odds_type = 1 AND (odds BETWEEN -0.99 AND -0.1 OR odds BETWEEN 0.65 AND 1))
        OR (odds_type = 2 AND odds >= 0.65)
        OR (odds_type = 3 AND odds >= 1.65)
        OR (odds_type = 4 AND (odds BETWEEN -1.54 AND -0.1 OR odds BETWEEN 1 AND 9))
        OR (odds_type = 5 AND (odds BETWEEN -154 AND -10 OR odds BETWEEN 100 AND 900)), false) AS qualifies
FROM saba_wager
