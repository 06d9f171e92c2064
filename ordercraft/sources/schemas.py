"""Spark schemas of the raw inputs, exactly as the ordering and courier apps write them."""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("exclusions", StringType()), ("extras", StringType()), ("order_time", TimestampNTZType()),
)
TRIPS = _schema(
    ("order_id", LongType()), ("courier_id", LongType()), ("pickup_time", StringType()),
    ("distance", StringType()), ("duration", StringType()), ("cancellation", StringType()),
)
COURIERS = _schema(("courier_id", LongType()), ("registration_date", DateType()))
RATINGS = _schema(
    ("order_id", LongType()), ("rating", IntegerType()), ("review", StringType()), ("rated_at", TimestampNTZType()),
)
PRODUCTS = _schema(("product_id", LongType()), ("product_name", StringType()))
RECIPES = _schema(("product_id", LongType()), ("components", StringType()))
COMPONENTS = _schema(("component_id", IntegerType()), ("component_name", StringType()))
PRICES = _schema(("product_id", LongType()), ("price", DecimalType(12, 2)))
COMPONENT_COSTS = _schema(("component_id", LongType()), ("unit_cost", DecimalType(12, 2)), ("extra_fee", DecimalType(12, 2)))
DELIVERY_QUOTES = _schema(("order_id", LongType()), ("promised_min", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "trips": TRIPS,
    "couriers": COURIERS,
    "ratings": RATINGS,
    "products": PRODUCTS,
    "recipes": RECIPES,
    "components": COMPONENTS,
    "prices": PRICES,
    "component_costs": COMPONENT_COSTS,
    "delivery_quotes": DELIVERY_QUOTES,
}

# Cleaned forms.
CLEAN_TRIPS = _schema(
    ("order_id", LongType()), ("courier_id", LongType()), ("pickup_time", TimestampNTZType()),
    ("distance_km", DecimalType(10, 3)), ("duration_min", IntegerType()), ("cancellation", StringType()),
)

# What is known of an order while its lines and trips arrive.
ORDER_PROGRESS = _schema(
    ("order_id", LongType()), ("first_time", TimestampNTZType()), ("last_time", TimestampNTZType()),
    ("pickup_time", TimestampNTZType()), ("cancelled", BooleanType()),
)
