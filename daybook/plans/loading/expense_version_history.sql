WITH observed AS (
    SELECT r.owner_id, r.id, r.batch, r.record_id, r.fetched_at, i.id IS NULL AS is_deleted,
           struct_pack(i.date, i.description, i.is_payment, i.cost, i.category, i.user_names,
                       i.net_balance, i.paid_share, i.owed_share, i.group_id,
                       i.group_name) AS content
    FROM expense_records r
    LEFT JOIN {{shared_expense_ingest}} i USING (record_id)
    WHERE i.id IS NOT NULL OR (r.id IS NOT NULL AND r.deleted_at IS NOT NULL)
), compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER landing AS opens
    FROM observed
    WINDOW landing AS (PARTITION BY owner_id, id ORDER BY batch, record_id)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER landing AS INTEGER) AS version_no
    FROM compared
    WINDOW landing AS (PARTITION BY owner_id, id ORDER BY batch, record_id)
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY owner_id, id, version_no) AS observations
    FROM numbered
    QUALIFY opens
)
SELECT owner_id, id, version_no, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY owner_id, id ORDER BY version_no) AS valid_to,
       is_deleted, observations, unnest(content)
FROM versions
