WITH matches AS (
    SELECT rule_id, place FROM {{bank_rule_matches}}
    UNION ALL
    SELECT rule_id, row_number() OVER (PARTITION BY record_id ORDER BY category_rank, rule_id)
    FROM expense_records e
    JOIN category_rules r ON r.source = 'shared' AND r.value = e.category.name
    WHERE deleted_at IS NULL
)
SELECT rule_id, count(place) AS matched, count(*) FILTER (place = 1) AS won,
       CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM category_rules
LEFT JOIN matches USING (rule_id)
GROUP BY rule_id
