SELECT view_name, if(amount > 0, length(amount::VARCHAR), sign(amount))::INT AS band,
       count(*) AS accounts, sum(amount)::VARCHAR AS total_amount,
       min(amount)::VARCHAR AS lowest_amount, max(amount)::VARCHAR AS highest_amount,
       first(address ORDER BY amount DESC, address) AS top_address
FROM (
    SELECT 'current_token_balances' AS view_name, address, balance AS amount FROM balances
    UNION ALL SELECT 'current_delegate_power', delegate_address, power FROM powers
    UNION ALL SELECT 'current_delegations', delegator, balance FROM delegations
)
GROUP BY view_name, band
