-- Near matches among the pending deposits and open lines that a reconciliation leaves without a partner.
WITH pending AS (
    SELECT d.id, d.transaction_id, d.ref_code, d.net_amount, d.bank_account_id, b.code AS bank_code
    FROM deposit d JOIN bank_account a ON a.id = d.bank_account_id JOIN bank b ON b.id = a.bank_id
    WHERE d.currency = 'VND' AND d.status = 1 AND d.payment_method_code IN ('DLBT', 'DLBT60')
      AND a.auto_status = 2 AND b.code IN ('VTB', 'EXIM', 'ACB', 'VCB')
      AND d.id NOT IN (SELECT deposit_id FROM online_bank_data WHERE deposit_id <> 0)
    QUALIFY row_number() OVER (PARTITION BY d.ref_code, d.net_amount, d.bank_account_id ORDER BY d.id) = 1
),
open_lines AS (SELECT * FROM online_bank_data WHERE deposit_id = 0 AND CAST(timezone('UTC', transaction_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-03'),
candidates AS (
    SELECT l.id AS line_id, p.id AS deposit_id, l.bank_account_id, l.amount, p.net_amount, p.ref_code, p.transaction_id
    FROM open_lines l JOIN pending p
      ON p.bank_account_id = l.bank_account_id AND p.net_amount = round(l.amount / 1000, 5)
    WHERE p.ref_code IS NOT NULL AND p.ref_code <> ''
      AND regexp_matches(l.bank_description,
                         '(^|[^\p{L}\p{N}_])' || regexp_escape(p.ref_code) || '([^\p{L}\p{N}_]|$)')
),
per_deposit AS (
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY deposit_id ORDER BY line_id) = 1
),
matches AS (
    SELECT * FROM per_deposit QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY deposit_id) = 1
),
pairs AS (
    SELECT p.id AS deposit_id, l.id AS line_id, round(l.amount / 1000, 5) AS line_amount, p.net_amount,
           regexp_matches(l.bank_description, '(^|[^\p{L}\p{N}_])' || regexp_escape(p.ref_code) || '([^\p{L}\p{N}_]|$)') AS whole_word,
           contains(translate(l.bank_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    translate(p.ref_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS anywhere
    FROM pending p JOIN open_lines l ON p.bank_account_id = l.bank_account_id
    WHERE p.ref_code <> '' AND p.id NOT IN (SELECT deposit_id FROM matches) AND l.id NOT IN (SELECT line_id FROM matches)
)
SELECT deposit_id, line_id,
       CASE WHEN line_amount = net_amount AND whole_word THEN 'match' WHEN line_amount = net_amount AND anywhere THEN 'code'
            ELSE 'amount' END AS finding,
       CAST(line_amount - net_amount AS DECIMAL(20,6)) AS difference
FROM pairs WHERE whole_word OR (anywhere AND line_amount = net_amount)
