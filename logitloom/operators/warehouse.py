"""Build examples from typed warehouse tables. ``features`` is an array of fields, with null for missing values.

Product catalogs grow with the business and one product can skew the fact table, so both joins use ``lookup_join``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.functions.encoding import field_array, encode_flag
from logitloom.functions.numbers import bucketize, nan_to_null
from logitloom.plans.lookup import lookup_join

# The fields of a click example, in array order.
CLICK_FIELDS = (
    "sku",
    "product_group",
    "brand",
    "on_sale",
    "free_shipping",
    "is_member",
    "price_band",
    "search_term",
)

# Inclusive lower bounds of the price bands after the first.
PRICE_BAND_EDGES = (5, 10, 20, 50, 100, 200, 500)

LARGE_QUANTITY_THRESHOLD = 25
HIGH_DISCOUNT_THRESHOLD = 0.055


def build_click_examples(impressions: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``row_id``, ``label`` and ``features`` (:data:`CLICK_FIELDS`) for each impression with a known outcome."""
    labeled_df = impressions.filter(F.col("clicked").isNotNull()).select(
        F.col("impression_id").alias("row_id"),
        F.col("clicked").cast("double").alias("label"),
        "product_id",
        *(
            encode_flag(F.col(name)).alias(name)
            for name in ("on_sale", "free_shipping", "is_member")
        ),
        bucketize(F.col("price"), PRICE_BAND_EDGES).alias("price_band"),
        "search_term",
    )
    joined_df = lookup_join(
        labeled_df,
        products.select("product_id", "sku", "product_group", "brand"),
        ["product_id"],
    )
    return joined_df.select(
        "row_id", "label", field_array(*map(F.col, CLICK_FIELDS)).alias("features")
    )


def build_return_examples(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Build one example per line item with a matching part, labeled positive if it was returned.

    The fields are the part key, type and brand, plus flags for a large quantity, a high discount (null if
    there is no discount) and a fulfilled line.
    """
    discount = nan_to_null(F.col("l_discount"))
    labeled_df = lineitem.filter(F.col("l_returnflag").isNotNull()).select(
        (F.col("l_returnflag") == "R").cast("double").alias("label"),
        F.col("l_partkey").alias("p_partkey"),
        encode_flag(nan_to_null(F.col("l_quantity")) > LARGE_QUANTITY_THRESHOLD).alias(
            "large"
        ),
        encode_flag(F.when(discount != 0, discount > HIGH_DISCOUNT_THRESHOLD)).alias(
            "deep"
        ),
        encode_flag(F.nullif("l_linestatus", F.lit("")) == "F").alias("fulfilled"),
    )
    catalog_df = part.select(
        "p_partkey", "p_type", "p_brand", F.lit(True).alias("listed")
    )
    fields = map(
        F.col, ("p_partkey", "p_type", "p_brand", "large", "deep", "fulfilled")
    )
    return (
        lookup_join(labeled_df, catalog_df, ["p_partkey"])
        .filter("listed")
        .select("label", field_array(*fields).alias("features"))
    )
