-- Every JSON entry of every usable response.
SELECT response_id, owner_id, batch, feed, unnest(entries) AS entry,
       CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_pos
FROM {{fitness_lists}}
