-- Statement lines of the acb bank pages, one per list element with its position.
WITH pages AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.transactions') AS arr
    FROM feed_payload
    WHERE source = 'acb' AND http_status = 200 AND json_valid(body) AND json_extract(body, '$.success') = 'true'
),
items AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
)
SELECT payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'Reference' AS bank_reference, e->>'Description' AS bank_description,
       try_cast(replace(e->>'Amount', ',', '') AS DECIMAL(20,6)) AS amount, try_strptime(e->>'TransactionDateFull', '%d/%m/%Y %H:%M:%S') AS transaction_date
FROM items 
