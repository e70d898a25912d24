SELECT page_id, coalesce(entry_pos, -1) AS entry_pos, p.owner_id, p.account, id AS transaction_id,
       name, entry.date AS date_text, entry.amount AS amount_text, entry.category AS path,
       entry.personal_finance_category."primary" AS primary_label,
       entry.personal_finance_category.detailed AS detailed_label
FROM bank_pages p
LEFT JOIN {{bank_entries}} USING (page_id)
