WITH causes AS (
    SELECT *, sender AS actor FROM transfers
    UNION ALL BY NAME SELECT *, delegator AS actor FROM delegation_changes
)
SELECT p.id, delegate_address, (power - previous_power)::VARCHAR AS power_change, c.id AS cause_id,
       c.event_type AS cause_type, actor
FROM power_changes p LEFT JOIN causes c
  ON c.transaction_key = p.transaction_key AND c.block_key = p.block_key
 AND c.log_index < p.log_index
QUALIFY 1 = row_number() OVER (PARTITION BY p.id ORDER BY c.log_index DESC, c.id DESC)
