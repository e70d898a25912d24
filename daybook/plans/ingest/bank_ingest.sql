SELECT page_id, entry_pos, owner_id, id, name, date, category, merchant_name, account, amount
FROM {{bank_entries}}
JOIN {{categorize_by_priority}} USING (page_id, entry_pos)
WHERE reason IS NULL
