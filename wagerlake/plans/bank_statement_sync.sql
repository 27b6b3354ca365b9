-- New lines of the recorded polls up to each poll's first page without one, with the deposits they are matched to.
WITH
feed_payload AS (
    SELECT p.page_id AS payload_id, p.poll_id, p.page, p.bank_id, p.bank_account_id, lower(b.code) AS source, 200 AS http_status, p.body
    FROM bank_page p JOIN bank_account a ON a.id = p.bank_account_id JOIN bank b ON b.id = a.bank_id
    WHERE a.auto_status = 2 AND a.status = 1 AND a.login_name IS NOT NULL AND a.password IS NOT NULL AND a.account_no IS NOT NULL
      AND ((a.provider = 1 AND b.code IN ('VTB', 'ACB', 'EXIM')) OR (a.provider = 3 AND b.code = 'VCB'))
),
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
unknown AS (
    SELECT * FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.hash_id = i.hash_id
                      AND (i.source <> 'vcb' OR s.bank_account_id = i.bank_account_id))
),
ends AS (
    SELECT poll_id, min(page) AS page FROM feed_payload
    WHERE payload_id NOT IN (SELECT payload_id FROM unknown) GROUP BY poll_id
),
new_lines AS (
    SELECT u.*, (SELECT max(id) FROM online_bank_data) + row_number() OVER (ORDER BY u.payload_id, u.position) AS id
    FROM (
        SELECT u.* FROM unknown u JOIN feed_payload p USING (payload_id) LEFT JOIN ends e USING (poll_id)
        WHERE e.page IS NULL OR p.page < e.page
        QUALIFY row_number() OVER (PARTITION BY hash_id, CASE WHEN u.source = 'vcb' THEN u.bank_account_id END
                                   ORDER BY payload_id, position) = 1
    ) u
),
pending AS (
    SELECT d.id, d.transaction_id, d.ref_code, d.net_amount, d.bank_account_id, b.code AS bank_code
    FROM deposit d JOIN bank_account a ON a.id = d.bank_account_id JOIN bank b ON b.id = a.bank_id
    WHERE d.currency = 'VND' AND d.status = 1 AND d.payment_method_code IN ('DLBT', 'DLBT60')
      AND a.auto_status = 2 AND b.code IN ('VTB', 'EXIM', 'ACB', 'VCB')
      AND d.id NOT IN (SELECT deposit_id FROM online_bank_data WHERE deposit_id <> 0)
    QUALIFY row_number() OVER (PARTITION BY d.ref_code, d.net_amount, d.bank_account_id ORDER BY d.id) = 1
),
all_lines AS (
    SELECT id, bank_account_id, bank_description, amount, transaction_date, deposit_id FROM online_bank_data UNION ALL
    SELECT id, bank_account_id, bank_description, amount, timezone('UTC', transaction_date), 0 FROM new_lines
),
open_lines AS (SELECT * FROM all_lines WHERE deposit_id = 0 AND CAST(timezone('UTC', transaction_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-04-03'),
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
SELECT n.payload_id AS page_id, n.position, n.bank_id, n.bank_account_id, n.bank_reference, n.bank_description, n.amount,
       n.transaction_date, n.hash_id, coalesce(m.deposit_id, 0) AS deposit_id, m.transaction_id, m.net_amount AS deposit_amount
FROM new_lines n LEFT JOIN matches m ON m.line_id = n.id
