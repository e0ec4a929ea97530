"""Reports on runs, the ledger and the inputs, implemented as DataFrame transformations."""
