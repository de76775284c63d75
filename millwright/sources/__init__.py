"""Plant table contracts, readers and writers."""
