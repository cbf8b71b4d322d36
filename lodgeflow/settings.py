"""Settings of the price-model pipeline.

Every job takes a ``Settings`` object; the defaults are the production preset.
Overrides are ordinary keyword arguments: ``Settings(max_price=500)`` or
``DEFAULTS.replace(num_trees=400)``.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

# The supplier's listing layout: the 16 columns of a delivered file, in file order.
LISTING_COLUMNS: tuple[str, ...] = (
    "id",
    "name",
    "host_id",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
)

# Spark SQL types of the listing columns.
LISTING_TYPES: dict[str, str] = {
    "id": "bigint",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "neighbourhood_group": "string",
    "neighbourhood": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "price": "bigint",
    "minimum_nights": "bigint",
    "number_of_reviews": "bigint",
    "last_review": "string",
    "reviews_per_month": "double",
    "calculated_host_listings_count": "bigint",
    "availability_365": "bigint",
}

LISTING_DDL = ", ".join(f"{c} {LISTING_TYPES[c]}" for c in LISTING_COLUMNS)

# The five boroughs the category check expects, exactly as written.
BOROUGHS: tuple[str, ...] = ("Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island")

# Numeric inputs that the model fills with zero when missing.
ZERO_FILLED_COLUMNS: tuple[str, ...] = (
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
    "longitude",
    "latitude",
)


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude rectangle."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


@dataclass(frozen=True)
class Settings:
    """All tunable values of the pipeline, defaulting to the production preset."""

    # cleaning
    min_price: int = 10
    max_price: int = 350
    clean_box: Box = Box(-74.25, -73.50, 40.5, 41.0)
    # validation
    check_box: Box = Box(-74.25, -73.50, 40.5, 41.2)
    boroughs: tuple[str, ...] = BOROUGHS
    kl_threshold: float = 0.2
    min_row_ratio: float = 0.5
    max_row_ratio: float = 1.5
    # strict cleaning
    strict_drop: tuple[str, ...] = ("host_name", "name", "last_review")
    strict_price_limit: int = 1000
    # splits
    test_size: float = 0.2
    val_size: float = 0.2
    seed: int = 42
    stratify_by: str = "neighbourhood_group"
    # features
    max_tfidf_features: int = 5
    date_fill: str = "2010-01-01"
    # forest
    num_trees: int = 100
    max_depth: int = 15
    min_samples_leaf: int = 3
    min_samples_split: int = 4
    max_features: float = 0.5
    max_bins: int = 32
    forest_seed: int = 42
    # gate
    min_r2: float = 0.50
    max_mae: float = 40.0
    # free-form extras kept with a saved model
    tags: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def replace(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)

    def forest_params(self) -> dict:
        """The forest settings as recorded next to a fitted model."""
        return {
            "num_trees": self.num_trees,
            "max_depth": self.max_depth,
            "min_samples_leaf": self.min_samples_leaf,
            "min_samples_split": self.min_samples_split,
            "max_features": self.max_features,
            "max_bins": self.max_bins,
            "seed": self.forest_seed,
        }


DEFAULTS = Settings()
