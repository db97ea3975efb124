SELECT delegate_address, delegators AS total_delegations, funded AS non_zero_delegations
FROM backing
