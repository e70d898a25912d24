"""The reporting tables: skis, vitals and the ledger."""
