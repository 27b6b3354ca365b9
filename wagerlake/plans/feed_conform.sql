-- Decoded JSON wagers cut to the warehouse columns, stamped with the load time.
SELECT bet_id, parent_bet_id, player_name, currency, bet_amount, win_amount, row_version, bet_time,
       TIMESTAMP '2024-04-01 00:00:00' AS create_at, TIMESTAMP '2024-04-01 00:00:00' AS update_at
FROM (
WITH pages AS (
    SELECT payload_id, fetched_at, json_extract(body, '$.data') AS arr
    FROM feed_payload
    WHERE source = 'pgsoft_json' AND http_status = 200 AND json_valid(body)
      AND coalesce(json_type(json_extract(body, '$.error')), 'NULL') = 'NULL'
),
items AS (
    SELECT payload_id, fetched_at, i, json_extract(arr, '$[' || i || ']') AS e
    FROM pages, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS r(i)
),
decoded AS (
    SELECT payload_id, fetched_at, CAST(i AS INTEGER) AS position,
           try_cast(e->>'betId' AS BIGINT) AS bet_id, try_cast(e->>'parentBetId' AS BIGINT) AS parent_bet_id,
           e->>'playerName' AS player_name, e->>'currency' AS currency, try_cast(e->>'gameId' AS INTEGER) AS game_id,
           try_cast(e->>'betAmount' AS DECIMAL(20,6)) AS bet_amount, try_cast(e->>'winAmount' AS DECIMAL(20,6)) AS win_amount,
           try_cast(e->>'balanceBefore' AS DECIMAL(20,6)) AS balance_before,
           try_cast(e->>'balanceAfter' AS DECIMAL(20,6)) AS balance_after,
           try_cast(e->>'rowVersion' AS BIGINT) AS row_version,
           make_timestamp(try_cast(e->>'betTime' AS BIGINT) * 1000) AS bet_time
    FROM items
)
SELECT payload_id, position, bet_id, parent_bet_id, player_name, currency, game_id, bet_amount, win_amount, balance_before, balance_after, row_version, bet_time FROM decoded
)
