"""A layered warehouse: four raw sources, staging tables, analytics models and dashboard tables."""
