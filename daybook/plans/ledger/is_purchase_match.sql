-- Whether the bank row b can be the purchase with which the owner paid the expense s.
s.owner_id = b.owner_id AND b.name <> 'Venmo'
AND NOT s.is_payment AND s.paid_share > 0 AND s.net_balance IS NOT NULL
AND CASE WHEN regexp_matches(b.name, '^[Aa][Mm][Aa][Zz][Oo][Nn]')
         THEN abs(s.paid_share - b.amount) <= 15 AND abs(b.date - s.date) <= 1
         WHEN b.name = 'Convenience Check Adjustment'
         THEN abs(s.paid_share - b.amount) <= 5 AND abs(b.date - s.date) <= 15
         ELSE abs(s.paid_share - b.amount) <= 5 AND abs(b.date - s.date) <= 1
              AND b.category = s.category END
