-- Every valid landed bank entry, categorised, with its batch and its account's mark.
SELECT i.*, p.batch,
       coalesce((SELECT max(date) FROM bank_transactions s
                 WHERE s.owner_id = i.owner_id AND s.account = i.account),
                DATE '2022-03-16') AS mark
FROM {{bank_ingest}} i
JOIN bank_pages p USING (page_id)
