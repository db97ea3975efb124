SELECT delegator, balance::VARCHAR AS delegator_balance, delegate, prior_delegate,
       block_timestamp AS delegated_timestamp
FROM delegations
