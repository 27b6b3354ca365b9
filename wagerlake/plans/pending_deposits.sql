-- Bank-transfer deposits still waiting for a statement line, one per code, amount and account.
WITH pending AS (
    SELECT d.id, d.transaction_id, d.ref_code, d.net_amount, d.bank_account_id, b.code AS bank_code
    FROM deposit d JOIN bank_account a ON a.id = d.bank_account_id JOIN bank b ON b.id = a.bank_id
    WHERE d.currency = 'VND' AND d.status = 1 AND d.payment_method_code IN ('DLBT', 'DLBT60')
      AND a.auto_status = 2 AND b.code IN ('VTB', 'EXIM', 'ACB', 'VCB')
      AND d.id NOT IN (SELECT deposit_id FROM online_bank_data WHERE deposit_id <> 0)
    QUALIFY row_number() OVER (PARTITION BY d.ref_code, d.net_amount, d.bank_account_id ORDER BY d.id) = 1
)
SELECT * FROM pending
