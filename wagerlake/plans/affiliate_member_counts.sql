-- Registered members per affiliate, whatever their status.
SELECT affiliate_id, count(*) AS total_members FROM members WHERE affiliate_id > 0 GROUP BY 1
