-- Decoded statement lines whose fingerprint is not stored yet, one per fingerprint (per account for VCB).
WITH
pages_exim AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.data.currentHistoryList') AS arr
    FROM feed_payload
    WHERE source = 'exim' AND http_status = 200 AND json_valid(body) AND json_extract(body, '$.success') = 'true'
),
items_exim AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages_exim, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
),
lines_exim AS (
SELECT 'exim' AS source, payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'tranRef' AS bank_reference, e->>'tranDesc' AS bank_description,
       try_cast(e->>'amount' AS DECIMAL(20,6)) AS amount, try_strptime(e->>'tranTimeNoFormat', '%Y%m%d%H%M%S') AS transaction_date
FROM items_exim 
),
pages_acb AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.transactions') AS arr
    FROM feed_payload
    WHERE source = 'acb' AND http_status = 200 AND json_valid(body) AND json_extract(body, '$.success') = 'true'
),
items_acb AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages_acb, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
),
lines_acb AS (
SELECT 'acb' AS source, payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'Reference' AS bank_reference, e->>'Description' AS bank_description,
       try_cast(replace(e->>'Amount', ',', '') AS DECIMAL(20,6)) AS amount, try_strptime(e->>'TransactionDateFull', '%d/%m/%Y %H:%M:%S') AS transaction_date
FROM items_acb 
),
pages_vtb AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.data.transactions') AS arr
    FROM feed_payload
    WHERE source = 'vtb' AND http_status = 200 AND json_valid(body) AND json_extract(body, '$.success') = 'true'
),
items_vtb AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages_vtb, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
),
lines_vtb AS (
SELECT 'vtb' AS source, payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'trxId' AS bank_reference, e->>'remark' AS bank_description,
       try_cast(e->>'amount' AS DECIMAL(20,6)) AS amount, try_strptime(e->>'processDate', '%d-%m-%Y %H:%M:%S') AS transaction_date
FROM items_vtb 
),
pages_vcb AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.data') AS arr
    FROM feed_payload
    WHERE source = 'vcb' AND http_status = 200 AND json_valid(body) 
),
items_vcb AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages_vcb, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
),
lines_vcb AS (
SELECT 'vcb' AS source, payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'referenceNumber' AS bank_reference, e->>'memo' AS bank_description,
       try_cast(replace(replace(e->>'money', ',', ''), '+', '') AS DECIMAL(20,6)) AS amount, timezone('UTC', to_timestamp(try_cast(e->>'createdAt' AS BIGINT))) AS transaction_date
FROM items_vcb WHERE e->>'type' = 'deposit'
),
incoming AS (
    SELECT *, sha1(coalesce(bank_reference, '') || coalesce(bank_description, '')
                   || coalesce(rtrim(rtrim(CAST(amount AS VARCHAR), '0'), '.'), '')
                   || coalesce(strftime(transaction_date, '%-d'), '') || coalesce(strftime(transaction_date, '%-m'), '')
                   || coalesce(strftime(transaction_date, '%Y'), '')) AS hash_id
    FROM (SELECT * FROM lines_exim UNION ALL SELECT * FROM lines_acb UNION ALL SELECT * FROM lines_vtb
          UNION ALL SELECT * FROM lines_vcb)
),
stored AS (
    SELECT bank_account_id,
           sha1(coalesce(bank_reference, '') || coalesce(bank_description, '')
                || coalesce(rtrim(rtrim(CAST(amount AS VARCHAR), '0'), '.'), '')
                || coalesce(strftime(timezone('UTC', transaction_date), '%-d'), '')
                || coalesce(strftime(timezone('UTC', transaction_date), '%-m'), '')
                || coalesce(strftime(timezone('UTC', transaction_date), '%Y'), '')) AS hash_id
    FROM online_bank_data
),
others AS (
    SELECT * FROM incoming WHERE source <> 'vcb' AND hash_id NOT IN (SELECT hash_id FROM stored)
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY payload_id, position) = 1
),
vcb AS (
    SELECT * FROM incoming i WHERE source = 'vcb'
      AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.hash_id = i.hash_id AND s.bank_account_id = i.bank_account_id)
    QUALIFY row_number() OVER (PARTITION BY hash_id, bank_account_id ORDER BY payload_id, position) = 1
)
SELECT payload_id, position, bank_id, bank_account_id, bank_reference, bank_description, amount, transaction_date, hash_id
FROM others UNION ALL
SELECT payload_id, position, bank_id, bank_account_id, bank_reference, bank_description, amount, transaction_date, hash_id
FROM vcb
