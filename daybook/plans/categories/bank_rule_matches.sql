-- Every pair of a landed bank entry and a rule that matches it. Place 1 is the winner.
WITH tests AS (
    SELECT page_id, entry_pos,
           unnest(['transaction_id', 'name', 'primary', 'detailed', 'path0', 'path1', 'path2'])
               AS field,
           unnest([id, name, entry.personal_finance_category."primary",
                   entry.personal_finance_category.detailed,
                   entry.category[1], entry.category[2], entry.category[3]]) AS value
    FROM {{bank_entries}}
)
SELECT page_id, entry_pos, rule_id, field, category,
       row_number() OVER (PARTITION BY page_id, entry_pos
                          ORDER BY field_rank, category_rank, rule_id) AS place
FROM tests
JOIN category_rules USING (field, value)
WHERE source = 'bank'
