-- Per member and status, the payout accounts sorted by type, account number (nulls first) and id.
WITH detail AS (
    SELECT id, member_id, payment_type_code, verify_status,
           CASE WHEN json_valid(detail) THEN detail->>'account_no' END AS account_no,
           CASE WHEN json_valid(detail) THEN detail->>'account_name' END AS account_name,
           CASE WHEN json_valid(detail) THEN detail->>'bank_code' END AS bank_code,
           CASE WHEN json_valid(detail) THEN detail->>'bank_name' END AS bank_name
    FROM member_payment_account
)
SELECT m.id AS member_id, m.status,
       coalesce((SELECT list({'payment_type': d.payment_type_code, 'account_no': d.account_no,
                              'account_name': d.account_name, 'bank_name': d.bank_name,
                              'verify_status': d.verify_status}
                             ORDER BY d.payment_type_code NULLS FIRST, d.account_no NULLS FIRST, d.id)
                 FROM detail d WHERE d.member_id = m.id), []) AS accounts
FROM members m
