"""DataFrame-to-DataFrame operators of the bank's batch work."""
