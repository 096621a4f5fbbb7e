"""Shop product categories and their importance levels."""

from collections.abc import Mapping

from pyspark.sql import Column

from siltworks.functions.text import map_values

# Maps each valid category to its importance level.
CATEGORY_IMPORTANCE = {
    "Electronics": "High",
    "Books": "Medium",
    "Furniture": "Low",
    "Stationery": "Low",
    "Clothing": "Low",
    "Toys": "Low",
}
CATEGORIES = tuple(CATEGORY_IMPORTANCE)

# Maps known misspellings in product data to the correct category.
KNOWN_MISSPELLINGS = {"Clothng": "Clothing"}


def category_importance(
    category: Column, importance_map: Mapping[str, str] = CATEGORY_IMPORTANCE
) -> Column:
    """Look up a category's importance level by exact match. Return null if it is unmapped."""
    return map_values(category, importance_map).alias("category_importance")
