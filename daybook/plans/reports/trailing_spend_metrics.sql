WITH kinds AS (
    SELECT owner_id, date, unnest(['restaurant', 'variable']) AS kind,
           unnest([CASE WHEN category = 'restaurants' THEN amount END,
                   CASE WHEN is_variable THEN amount END]) AS amount
    FROM {{reconciled_ledger}}
), sums AS (
    SELECT owner_id, kind,
           CAST(coalesce(sum(amount) FILTER (date >= '2023-07-05'), 0) AS DECIMAL(28, 2))
               AS week_sum,
           coalesce(sum(amount), 0) AS quarter_sum
    FROM kinds
    GROUP BY ALL
)
SELECT owner_id,
       min(week_sum) FILTER (kind = 'restaurant') AS restaurant_week,
       min({{above_average}}) FILTER (kind = 'restaurant') AS restaurant_delta,
       min(week_sum) FILTER (kind = 'variable') AS variable_week,
       min({{above_average}}) FILTER (kind = 'variable') AS variable_delta
FROM sums
GROUP BY owner_id
