SELECT page_id, entry_pos,
       min(m.category) FILTER (place = 1) AS category,
       min(m.rule_id) FILTER (place = 1) AS rule_id,
       min(m.field) FILTER (place = 1) AS field,
       count(m.rule_id) AS rules_matched,
       count(DISTINCT m.category) AS categories_matched
FROM {{bank_entries}}
LEFT JOIN {{bank_rule_matches}} m USING (page_id, entry_pos)
GROUP BY page_id, entry_pos
