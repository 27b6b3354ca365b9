-- Payout accounts flagged when their account number (from the JSON detail) is on more than one row;
-- a missing number counts as one value.
WITH detail AS (
    SELECT id, member_id, CASE WHEN json_valid(detail) THEN detail->>'account_no' END AS account_no
    FROM member_payment_account
)
SELECT id, member_id, account_no, count(*) OVER (PARTITION BY account_no) > 1 AS is_duplicate FROM detail
