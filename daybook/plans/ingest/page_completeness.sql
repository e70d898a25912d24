WITH requests AS (
    SELECT owner_id, account, batch, count(*) AS pages,
           first(total_transactions ORDER BY page_offset DESC, page_id DESC)
               FILTER (total_transactions IS NOT NULL) AS expected
    FROM bank_pages
    GROUP BY ALL
), delivered AS (
    SELECT owner_id, account, batch, count(*) AS entries, count(DISTINCT id) AS ids
    FROM {{bank_entries}}
    GROUP BY ALL
)
SELECT owner_id, account, batch, pages, coalesce(entries, 0) AS received,
       coalesce(ids, 0) AS distinct_ids, expected,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN received < expected THEN 'short'
            WHEN received = expected THEN 'complete' ELSE 'over' END AS status
FROM requests
LEFT JOIN delivered USING (owner_id, account, batch)
