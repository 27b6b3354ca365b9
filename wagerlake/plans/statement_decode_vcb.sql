-- Statement lines of the vcb bank pages, one per list element with its position.
WITH pages AS (
    SELECT payload_id, bank_id, bank_account_id, json_extract(body, '$.data') AS arr
    FROM feed_payload
    WHERE source = 'vcb' AND http_status = 200 AND json_valid(body) 
),
items AS (
    SELECT payload_id, bank_id, bank_account_id, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
)
SELECT payload_id, bank_id, bank_account_id, CAST(i AS INTEGER) AS position,
       e->>'referenceNumber' AS bank_reference, e->>'memo' AS bank_description,
       try_cast(replace(replace(e->>'money', ',', ''), '+', '') AS DECIMAL(20,6)) AS amount, timezone('UTC', to_timestamp(try_cast(e->>'createdAt' AS BIGINT))) AS transaction_date
FROM items WHERE e->>'type' = 'deposit'
