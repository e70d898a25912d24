WITH judged AS (
    SELECT 'bank_pages' AS source_table, page_id AS row_id, entry_pos, owner_id, reason
    FROM {{bank_entries}}
    UNION ALL
    SELECT 'bank_pages', page_id, -1, owner_id, 'bad_body'
    FROM bank_pages WHERE transactions IS NULL
    UNION ALL
    SELECT 'expense_records', record_id, -1, owner_id, reason FROM {{expense_entries}}
    UNION ALL
    SELECT 'fitness_responses', response_id, -1, owner_id, 'bad_body'
    FROM {{fitness_lists}} WHERE entries IS NULL
    UNION ALL
    SELECT 'fitness_responses', response_id, entry_pos, owner_id, reason
    FROM ({{activity_entries}}
          UNION ALL BY NAME {{daily_series_entries}}
          UNION ALL BY NAME {{heart_entries}}
          UNION ALL BY NAME {{sleep_entries}})
)
SELECT * FROM judged WHERE reason IS NOT NULL
