-- Polled, active bank accounts with their route or the reason they cannot be polled.
SELECT a.id, b.code AS bank_code, a.provider,
       CASE WHEN a.login_name IS NULL OR a.password IS NULL OR a.account_no IS NULL OR a.provider <= 0 THEN 'invalid'
            WHEN (a.provider = 1 AND b.code IN ('VTB', 'ACB', 'EXIM')) OR (a.provider = 3 AND b.code = 'VCB') THEN b.code
            ELSE 'unsupported' END AS route
FROM bank_account a LEFT JOIN bank b ON b.id = a.bank_id
WHERE a.auto_status = 2 AND a.status = 1
