-- SHA-1 fingerprint of every stored statement line.
SELECT id,
       sha1(coalesce(bank_reference, '') || coalesce(bank_description, '')
            || coalesce(rtrim(rtrim(CAST(amount AS VARCHAR), '0'), '.'), '')
            || coalesce(strftime(timezone('UTC', transaction_date), '%-d'), '')
            || coalesce(strftime(timezone('UTC', transaction_date), '%-m'), '')
            || coalesce(strftime(timezone('UTC', transaction_date), '%Y'), '')) AS hash_id
FROM online_bank_data
