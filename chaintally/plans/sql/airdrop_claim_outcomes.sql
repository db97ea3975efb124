SELECT claimant, claimed::VARCHAR AS claimed, claim_block,
       (SELECT arg_max(delegate, place) FROM delegation_changes
        WHERE delegator = claimant AND block_number <= claim_block) AS delegate_at_claim,
       (SELECT min(block_number) FROM payments
        WHERE sender = claimant AND place > claim_place) AS first_send_block,
       (SELECT coalesce(sum(change), 0)::VARCHAR FROM entries
        WHERE address = claimant AND block_number <= claim_block + 216000) AS balance_after_month,
       (SELECT coalesce(sum(change), 0)::VARCHAR FROM entries
        WHERE address = claimant) AS current_balance
FROM (SELECT claimant, sum(amount) AS claimed, min(block_number) AS claim_block,
             min(place) AS claim_place
      FROM claims GROUP BY claimant)
