-- Wager logins with no member row, per product, with their row counts.
WITH logins AS (
    SELECT 'pgsoft' AS product, player_name AS login_name FROM pgsoft_wager
    UNION ALL
    SELECT 'saba', vendor_member_id FROM saba_wager
)
SELECT product, login_name, count(*) AS wager_count
FROM logins
WHERE login_name IS NOT NULL
  AND login_name NOT IN (SELECT login_name FROM members WHERE login_name IS NOT NULL)
GROUP BY 1, 2
