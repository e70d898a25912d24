SELECT DISTINCT s.owner_id, s.id, s.date, description, category, paid_share, owed_share
FROM shared_expenses s
ANTI JOIN {{purchase_pairs}} p ON p.owner_id = s.owner_id AND p.shared_id = s.id
WHERE NOT is_payment AND paid_share > 0 AND net_balance IS NOT NULL
