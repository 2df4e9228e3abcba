"""Dimension builders: cleansed sales rows to keyed dimension tables.

Every builder is a pure function of the cleansed rows (and, for store and
product, of their parent dimensions). De-duplication is an aggregate, so it
combines map-side before any shuffle; keys come from
:mod:`starmart.functions.keys` and are reproducible for the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import survivors, with_surrogate_key
from starmart.schema import MONEY, RATING

CUSTOMER_ATTRIBUTES = [
    ("customer_first_name", "first_name"),
    ("customer_last_name", "last_name"),
    ("customer_age_clean", "age"),
    ("customer_email", "email"),
    ("customer_country", "country"),
    ("customer_postal_code", "postal_code"),
    ("customer_pet_type", "pet_type"),
    ("customer_pet_name", "pet_name"),
    ("customer_pet_breed", "pet_breed"),
]
CUSTOMER_COLUMNS = [out for _, out in CUSTOMER_ATTRIBUTES]
# The columns the sales fact uses to look a customer up.
CUSTOMER_LOOKUP = ["first_name", "last_name", "email", "age"]


def _project(df: DataFrame, mapping) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per distinct nine-attribute customer tuple."""
    tuples = _project(clean, CUSTOMER_ATTRIBUTES).distinct()
    return with_surrogate_key(tuples, CUSTOMER_COLUMNS, "customer_id")


def dim_seller(clean: DataFrame) -> DataFrame:
    """One row per seller email, NULL included, with the first whole tuple."""
    rows = _project(clean, [
        ("seller_first_name", "first_name"),
        ("seller_last_name", "last_name"),
        ("seller_email", "email"),
        ("seller_country", "country"),
        ("seller_postal_code", "postal_code"),
    ])
    best = survivors(rows, ["email"], ["first_name", "last_name", "country", "postal_code"])
    keyed = with_surrogate_key(best, ["email"], "seller_id")
    return keyed.select("seller_id", "first_name", "last_name", "email", "country", "postal_code")


def dim_supplier(clean: DataFrame) -> DataFrame:
    """One row per supplier name, NULL included, with the first whole tuple."""
    rows = _project(clean, [
        ("supplier_name", "name"),
        ("supplier_contact", "contact_person"),
        ("supplier_email", "email"),
        ("supplier_phone", "phone"),
        ("supplier_address", "address"),
        ("supplier_city", "city"),
        ("supplier_country", "country"),
    ])
    attrs = ["contact_person", "email", "phone", "address", "city", "country"]
    best = survivors(rows, ["name"], attrs)
    return with_surrogate_key(best, ["name"], "supplier_id")


LOCATION_COLUMNS = ["store_city", "store_state", "store_country"]


def dim_location(clean: DataFrame) -> DataFrame:
    """Distinct (city, state, country) triples whose city is present."""
    triples = clean.where(F.col("store_city").isNotNull()).select(*LOCATION_COLUMNS).distinct()
    return with_surrogate_key(triples, LOCATION_COLUMNS, "location_id")


def store_survivors(clean: DataFrame) -> DataFrame:
    """One row per (store_name, store_address) with the first whole contact tuple."""
    rows = clean.where(F.col("store_name").isNotNull()).select(
        "store_name",
        F.col("store_location").alias("store_address"),
        "store_phone",
        "store_email",
        *LOCATION_COLUMNS,
    )
    attrs = ["store_phone", "store_email", *LOCATION_COLUMNS]
    return survivors(rows, ["store_name", "store_address"], attrs)


def dim_store(clean: DataFrame, locations: DataFrame, null_safe_location: bool = False) -> DataFrame:
    """One row per store name and address, with its location key.

    By default the location is found with plain equality, so a store whose
    state or country is NULL gets no ``location_id``; ``null_safe_location``
    matches NULLs to the location row holding the same triple instead.
    """
    stores = store_survivors(clean)
    loc = locations.select(
        "location_id", *[F.col(c).alias(f"__loc_{c}") for c in LOCATION_COLUMNS]
    )
    cond = None
    for c in LOCATION_COLUMNS:
        left, right = stores[c], loc[f"__loc_{c}"]
        term = left.eqNullSafe(right) if null_safe_location else left == right
        cond = term if cond is None else cond & term
    joined = stores.join(loc, cond, "left")
    keyed = with_surrogate_key(
        joined.select("store_name", "store_address", "store_phone", "store_email", "location_id"),
        ["store_name", "store_address"],
        "store_id",
    )
    return keyed


def dim_brand(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL product brands."""
    names = clean.where(F.col("product_brand").isNotNull()).select(
        F.col("product_brand").alias("brand_name")
    ).distinct()
    return with_surrogate_key(names, ["brand_name"], "brand_id")


def dim_product_category(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL product categories."""
    names = clean.where(F.col("product_category").isNotNull()).select(
        F.col("product_category").alias("category_name")
    ).distinct()
    return with_surrogate_key(names, ["category_name"], "category_id")


PRODUCT_KEY = ["product_name", "product_price", "product_color", "product_size"]
PRODUCT_ATTRIBUTES = [
    ("product_weight_clean", "product_weight"),
    ("product_material", "product_material"),
    ("product_description", "product_description"),
    ("product_rating_clean", "product_rating"),
    ("product_reviews_clean", "product_reviews"),
    ("product_release_date_clean", "product_release_date"),
    ("product_expiry_date_clean", "product_expiry_date"),
    ("pet_category", "pet_category"),
    ("product_brand", "product_brand"),
    ("product_category", "product_category"),
]


def product_keys(clean: DataFrame) -> DataFrame:
    """Keyed products before rounding: the unrounded price is part of the key.

    The sales fact looks products up on these unrounded values.
    """
    rows = clean.where(F.col("product_name").isNotNull()).select(
        "product_name",
        F.col("product_price_clean").alias("product_price"),
        "product_color",
        "product_size",
        *[F.col(src).alias(dst) for src, dst in PRODUCT_ATTRIBUTES],
    )
    best = survivors(rows, PRODUCT_KEY, [dst for _, dst in PRODUCT_ATTRIBUTES])
    return with_surrogate_key(best, PRODUCT_KEY, "product_id")


def dim_product(keyed_products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with stored precision and their brand and category keys."""
    p = keyed_products.alias("p")
    b = brands.alias("b")
    c = categories.alias("c")
    joined = p.join(b, F.col("p.product_brand") == F.col("b.brand_name"), "left").join(
        c, F.col("p.product_category") == F.col("c.category_name"), "left"
    )
    return joined.select(
        F.col("p.product_id").alias("product_id"),
        F.col("p.product_name").alias("product_name"),
        F.col("p.product_price").try_cast(MONEY).alias("product_price"),
        F.col("p.product_weight").try_cast(MONEY).alias("product_weight"),
        F.col("p.product_color").alias("product_color"),
        F.col("p.product_size").alias("product_size"),
        F.col("p.product_material").alias("product_material"),
        F.col("p.product_description").alias("product_description"),
        F.col("p.product_rating").try_cast(RATING).alias("product_rating"),
        F.col("p.product_reviews").alias("product_reviews"),
        F.col("p.product_release_date").alias("product_release_date"),
        F.col("p.product_expiry_date").alias("product_expiry_date"),
        F.col("p.pet_category").alias("pet_category"),
        F.col("b.brand_id").alias("brand_id"),
        F.col("c.category_id").alias("category_id"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Distinct observed sale dates with month and year."""
    dates = clean.where(F.col("sale_date_clean").isNotNull()).select(
        F.col("sale_date_clean").alias("date")
    ).distinct()
    return dates.select("date", F.month("date").alias("month"), F.year("date").alias("year"))


#: What identifies a row of each dimension with ids.
NATURAL_KEYS = {
    "dim_customer": CUSTOMER_COLUMNS,
    "dim_seller": ["email"],
    "dim_supplier": ["name"],
    "dim_location": LOCATION_COLUMNS,
    "dim_store": ["store_name", "store_address"],
    "dim_brand": ["brand_name"],
    "dim_product_category": ["category_name"],
    "dim_product": PRODUCT_KEY,
}
