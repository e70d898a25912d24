WITH labels AS (
    SELECT category.name AS label, count(*) AS records, count(DISTINCT owner_id) AS owners
    FROM expense_records
    WHERE deleted_at IS NULL
    GROUP BY ALL
)
SELECT l.*, r.category, r.rule_id
FROM labels l
LEFT JOIN category_rules r ON r.source = 'shared' AND r.value = l.label
QUALIFY row_number() OVER (PARTITION BY l.label ORDER BY r.category_rank, r.rule_id) = 1
