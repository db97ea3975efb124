"""Derive balances, voting power and delegations from events, and publish them as six views."""
