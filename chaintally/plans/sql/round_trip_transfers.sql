SELECT t.id, t.sender AS from_address, t.receiver AS to_address, t.value::VARCHAR AS amount,
       arg_min(back.id, back.place) AS return_id,
       min(back.block_number - t.block_number) AS blocks_apart
FROM payments t JOIN payments back
  ON back.sender = t.receiver AND back.receiver = t.sender AND back.value = t.value
 AND back.place > t.place AND back.block_number <= t.block_number + 7200
GROUP BY ALL
