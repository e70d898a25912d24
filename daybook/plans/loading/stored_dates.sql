-- The owner, source, feed and date of every stored row.
SELECT owner_id, 'bank' AS source, account AS feed, date FROM bank_transactions
UNION ALL SELECT owner_id, 'shared', 'expenses', date FROM shared_expenses
UNION ALL SELECT owner_id, 'activities', 'activities', date FROM activities
UNION ALL SELECT owner_id, 'wearable', 'activities/heart', date FROM heart_days
UNION ALL SELECT owner_id, 'wearable', 'sleep', date FROM sleep_sessions
UNION ALL SELECT owner_id, 'wearable', feed, date FROM daily_readings
