-- The statement table after writing matched deposits onto open lines dated 2024-01-01 to 2024-04-03.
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
)
SELECT o.id, o.bank_id, o.bank_account_id, o.bank_reference, o.bank_description, o.amount,
       timezone('UTC', o.transaction_date) AS transaction_date,
       coalesce(m.deposit_id, o.deposit_id) AS deposit_id,
       CASE WHEN m.deposit_id IS NOT NULL THEN m.transaction_id ELSE o.transaction_id END AS transaction_id,
       CAST(CASE WHEN m.deposit_id IS NOT NULL THEN m.net_amount ELSE o.deposit_amount END AS DECIMAL(20,6)) AS deposit_amount
FROM online_bank_data o LEFT JOIN matches m ON m.line_id = o.id
