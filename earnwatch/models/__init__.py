"""Models trained on the ledger. Training and scoring both run on the executors."""
