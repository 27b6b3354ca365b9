-- Lines without a deposit, dated 2024-01-01 to 2024-04-03 (UTC), both included.
SELECT id, bank_id, bank_account_id, bank_reference, bank_description, amount, timezone('UTC', transaction_date) AS transaction_date,
       deposit_id, transaction_id, deposit_amount
FROM online_bank_data
WHERE deposit_id = 0 AND CAST(timezone('UTC', transaction_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-03'
