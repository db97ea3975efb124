"""Reports on an event table. Amounts are exact decimals unless documented as strings."""
