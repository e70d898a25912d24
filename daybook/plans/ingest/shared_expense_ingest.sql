WITH first_listings AS (
    SELECT * FROM expense_groups
    QUALIFY row_number() OVER (PARTITION BY owner_id, batch, id ORDER BY listing_id) = 1
), first_rules AS (
    SELECT * FROM category_rules
    WHERE source = 'shared'
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY category_rank, rule_id) = 1
)
SELECT e.record_id, e.owner_id, e.id, e.date, e.description, e.is_payment, e.cost, r.category,
       e.user_names, e.net_balance, e.paid_share, e.owed_share,
       g.id AS group_id, g.name AS group_name
FROM {{expense_entries}} e
LEFT JOIN first_listings g ON g.owner_id = e.owner_id AND g.batch = e.batch AND g.id = e.group_id
LEFT JOIN first_rules r ON r.value = e.label
WHERE e.reason IS NULL
