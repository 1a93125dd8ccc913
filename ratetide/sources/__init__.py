"""Input readers and the storage layer that jobs use to persist and publish results."""
