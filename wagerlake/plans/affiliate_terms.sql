-- Affiliates paid monthly (exact match) with default tier rates and minimum filled.
SELECT affiliate_id, login_name,
       CAST(coalesce(commission_tier1, 28) AS DECIMAL(12,6)) AS commission_tier1,
       CAST(coalesce(commission_tier2, 38) AS DECIMAL(12,6)) AS commission_tier2,
       CAST(coalesce(commission_tier3, 48) AS DECIMAL(12,6)) AS commission_tier3,
       CAST(coalesce(min_active_player, 5) AS INTEGER) AS min_active_player
FROM affiliate_account
WHERE payout_frequency = 'monthly'
