"""Ingestion jobs that land incoming batches and load them into warehouse tables."""
