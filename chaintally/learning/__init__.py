"""Models of account behaviour, trained with Spark ML or computed from ledger statistics."""
