-- Each event's first topic and argument names. Addresses travel in topics, the others in data.
SELECT * FROM (VALUES
    ('Transfer', '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef',
     ['from', 'to'], ['value'], true),
    ('DelegateChanged', '0x3134e8a2e6d97e929a7e54011ea5485d7d196dd5f0ba4d4ef95803e8e3fc257f',
     ['delegator', 'fromDelegate', 'toDelegate'], [], true),
    ('DelegateVotesChanged', '0xdec2bacdd2f05b59de34da9b523dff8be42e5e38e818c82fdb0bae774387a724',
     ['delegate'], ['previousBalance', 'newBalance'], true),
    ('Approval', '0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925',
     ['owner', 'spender'], ['value'], false),
    ('Claim', '0x47cee97cb7acd717b3c0aa1435d004cd5b3c8c57d70dbceb4e4458bbd60e39d4',
     ['claimant'], ['amount'], false),
    ('MerkleRootChanged', '0x1b930366dfeaa7eb3b325021e4ae81e36527063452ee55b86c95f85b36f4c31c',
     [], ['merkleRoot'], false),
    ('OwnershipTransferred', '0x8be0079c531659141344cd1fd0a4f28419497f9722a3daafe3b4186f6b6457e0',
     ['previousOwner', 'newOwner'], [], false)
) AS definitions(event_type, signature, addresses, others, is_core)
