-- Decodable logs with their arguments. BIGNUM only adds, so a word is read bit by bit.
SELECT contract, event_type, is_core, lower(transaction_hash) AS transaction_hash, log_index,
       block_number, block_hash, copies,
       '{' || array_to_string(
           list_transform(addresses, lambda name, i:
               '"' || name || '":"0x' || lower(right(topics[i + 1], 40)) || '"')
           || list_transform(others, lambda name, i: '"' || name || '":' || CASE name
               WHEN 'merkleRoot' THEN '"' || lower(data) || '"'
               ELSE list_reduce(
                   string_split(unhex(substr(data, 64 * i - 61, 64))::BIT::VARCHAR, '')::BIGNUM[],
                   lambda so_far, digit: so_far + so_far + digit)::VARCHAR END), ',') || '}' AS args
FROM checked_logs WHERE reason IS NULL
