"""Log sources and the storage layer for events and views."""
