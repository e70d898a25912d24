"""The ledger: bank transactions adjusted for shared expenses and repayments."""
