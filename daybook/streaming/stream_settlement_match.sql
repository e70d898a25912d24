SELECT owner_id, id, date, amount, shared_id, shared_date, net_balance FROM {{settlement_match}}
