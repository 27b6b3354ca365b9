-- Storage partition keys of every slot wager row.
SELECT bet_id, row_version,
       CAST(year(timezone('UTC', bet_time)) * 100 + month(timezone('UTC', bet_time)) AS INTEGER) AS year_month,
       strftime(timezone('UTC', bet_time), '%m_%Y') AS mm_yyyy,
       year(timezone('UTC', bet_time)) AS year,
       quarter(timezone('UTC', bet_time)) AS quarter,
       (bet_id - 1) // 10000000000000 + 1 AS bet_id_range
FROM pgsoft_wager
