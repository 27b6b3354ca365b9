-- One document per member: identity fields, payout accounts sorted as in the nested list, VIP level of the reward account.
WITH detail AS (
    SELECT id, member_id, payment_type_code, verify_status,
           CASE WHEN json_valid(detail) THEN detail->>'account_no' END AS account_no,
           CASE WHEN json_valid(detail) THEN detail->>'account_name' END AS account_name,
           CASE WHEN json_valid(detail) THEN detail->>'bank_code' END AS bank_code,
           CASE WHEN json_valid(detail) THEN detail->>'bank_name' END AS bank_name
    FROM member_payment_account
),
levels AS (SELECT login_name, currency, arg_min(level, member_id) AS level FROM reward_member_account
           WHERE level IS NOT NULL GROUP BY login_name, currency)
SELECT m.id AS member_id, m.login_name, m.email, m.full_name, m.phone, m.currency, m.affiliate_id, m.status,
       m.create_at, m.update_at, coalesce(l.level, 1) AS vip_level,
       coalesce((SELECT list({'payment_type': d.payment_type_code, 'account_no': d.account_no,
                              'account_name': d.account_name, 'bank_name': d.bank_name,
                              'verify_status': d.verify_status}
                             ORDER BY d.payment_type_code NULLS FIRST, d.account_no NULLS FIRST, d.id)
                 FROM detail d WHERE d.member_id = m.id), []) AS accounts
FROM members m LEFT JOIN levels l ON l.login_name = m.login_name AND l.currency = m.currency
