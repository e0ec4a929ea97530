"""Jobs with side effects: sending requests, appending to the ledger or updating other tables."""
