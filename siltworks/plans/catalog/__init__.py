"""Load a game creature catalog from a paginated REST API into eight normalized tables and report on it."""
