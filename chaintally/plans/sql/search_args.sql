WITH payloads AS (
    SELECT e.id, event_type, block_number, json_keys(args) AS keys,
           coalesce((
               SELECT list({arg_name: j.key, arg_value: lower(j.value ->> '$')})
               FROM json_each(e.args) j WHERE j.type NOT IN ('NULL', 'ARRAY', 'OBJECT')
           ), []) AS pairs
    FROM chain_events e WHERE json_type(args) = 'OBJECT'
)
SELECT search_id, id, event_type, block_number
FROM payload_searches, payloads
WHERE [] = list_filter(coalesce(has_keys, []), lambda name: name IS NULL OR name NOT IN keys)
  AND [] = list_filter(coalesce(has_pairs, []), lambda pair:
      NOT list_contains(pairs, {arg_name: pair.arg_name, arg_value: lower(pair.arg_value)}))
