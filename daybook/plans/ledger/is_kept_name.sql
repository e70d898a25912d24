-- Whether a row's name lets it stay in the ledger.
name IS NULL OR name NOT IN ('HOMEOWNERS INSURANCE', 'GEICO') AND name NOT LIKE 'Amazon Tips%'
