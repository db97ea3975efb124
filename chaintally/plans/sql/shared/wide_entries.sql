-- Both sides of every contract's transfers in the log export, one transfer per event key.
SELECT contract, block_number, unnest([args ->> 'from', args ->> 'to']) AS address,
       unnest([-((args ->> 'value')::BIGNUM), (args ->> 'value')::BIGNUM]) AS change
FROM (SELECT * FROM log_events WHERE event_type = 'Transfer'
      QUALIFY 1 = row_number() OVER (
          PARTITION BY contract, transaction_hash, log_index ORDER BY block_number, block_hash))
