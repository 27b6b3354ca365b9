-- Per member, payout accounts in id order with a flag for account numbers on more than one row.
WITH detail AS (
    SELECT id, member_id, payment_type_code, verify_status,
           CASE WHEN json_valid(detail) THEN detail->>'account_no' END AS account_no,
           CASE WHEN json_valid(detail) THEN detail->>'account_name' END AS account_name,
           CASE WHEN json_valid(detail) THEN detail->>'bank_code' END AS bank_code,
           CASE WHEN json_valid(detail) THEN detail->>'bank_name' END AS bank_name
    FROM member_payment_account
),
flagged AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.account_no) > 1 AS is_duplicate FROM detail d
)
SELECT m.id AS member_id, m.login_name,
       coalesce((SELECT list({'id': f.id, 'payment_type_code': f.payment_type_code, 'account_no': f.account_no,
                              'account_name': f.account_name, 'bank_name': f.bank_name,
                              'verify_status': f.verify_status, 'is_duplicate': f.is_duplicate} ORDER BY f.id)
                 FROM flagged f WHERE f.member_id = m.id), []) AS accounts
FROM members m
