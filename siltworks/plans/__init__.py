"""Batch jobs, with one package per domain: sales, catalog, warehouse and learning."""
