"""Machine learning models trained on the shop data: categories, demand, recommendations and visitor behaviour."""
