"""Schemas and load-time validation constraints for the marketplace tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Column definition for a source table.

    ``name`` is the header in the raw export and ``type`` is the Spark type after loading. ``parent`` makes
    the column a foreign key to the same-named column of that table. ``loose_count`` marks a count entered
    manually at the source, so values are rounded to integers and invalid values are not errors.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    parent: str | None = None
    rename: str | None = None
    loose_count: bool = False

    @property
    def loaded_name(self) -> str:
        return self.rename or self.name


@dataclass(frozen=True)
class TableSpec:
    """Source table schema. ``key`` uses raw column names; ``record_id`` names a row number column added on load."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    record_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def renames(self) -> dict[str, str]:
        return {field.name: field.rename for field in self.fields if field.rename}

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def strictly_typed(self) -> list[Field]:
        """Fields for which a failed cast is a validation error."""
        return [
            field
            for field in self.fields
            if field.type != "string" and not field.loose_count
        ]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, using raw column names."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CUSTOMER_UNIQUE_ID = "customer_unique_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

TIMESTAMP_TYPE = "timestamp_ntz"


def _id_field(name: str, parent: str | None = None) -> Field:
    return Field(name, required=True, max_length=32, parent=parent)


def _amount_field(name: str) -> Field:
    return Field(name, "decimal(12,2)", required=True, minimum=0)


def _address_fields(prefix: str) -> tuple[Field, ...]:
    return (
        Field(f"{prefix}_zip_code_prefix", max_length=5),
        Field(f"{prefix}_city"),
        Field(f"{prefix}_state", max_length=2),
    )


CUSTOMERS = TableSpec(
    "customers",
    (
        _id_field("customer_id"),
        _id_field(CUSTOMER_UNIQUE_ID),
        *_address_fields("customer"),
    ),
    key=("customer_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _id_field("product_id"),
        Field("product_category_name"),
        Field(
            "product_name_lenght", "int", rename="product_name_length", loose_count=True
        ),
        Field(
            "product_description_lenght",
            "int",
            rename="product_description_length",
            loose_count=True,
        ),
        Field("product_photos_qty", "int", loose_count=True),
        Field("product_weight_g", "decimal(10,2)"),
        Field("product_length_cm", "decimal(10,2)"),
        Field("product_height_cm", "decimal(10,2)"),
        Field("product_width_cm", "decimal(10,2)"),
    ),
    key=("product_id",),
)

SELLERS = TableSpec(
    "sellers", (_id_field("seller_id"), *_address_fields("seller")), key=("seller_id",)
)

CATEGORIES = TableSpec(
    "categories",
    (
        Field(
            "product_category_name", required=True, rename="category_name_portuguese"
        ),
        Field("product_category_name_english", rename="category_name_english"),
    ),
    key=("product_category_name",),
)

ORDERS = TableSpec(
    "shop_orders",
    (
        _id_field("order_id"),
        _id_field("customer_id", parent="customers"),
        Field("order_status", required=True),
        Field(PURCHASED_AT, TIMESTAMP_TYPE, required=True),
        Field(APPROVED_AT, TIMESTAMP_TYPE),
        Field(SHIPPED_AT, TIMESTAMP_TYPE),
        Field(DELIVERED_AT, TIMESTAMP_TYPE),
        Field(ESTIMATED_DELIVERY_AT, TIMESTAMP_TYPE, required=True),
    ),
    key=("order_id",),
)

ITEMS = TableSpec(
    "order_items",
    (
        _id_field("order_id", parent="shop_orders"),
        Field("order_item_id", "bigint", required=True),
        _id_field("product_id", parent="products"),
        _id_field("seller_id", parent="sellers"),
        Field("shipping_limit_date", TIMESTAMP_TYPE),
        _amount_field("price"),
        _amount_field("freight_value"),
    ),
    key=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _id_field("order_id", parent="shop_orders"),
        Field("payment_sequential", "bigint", required=True),
        Field("payment_type", required=True),
        Field("payment_installments", "int", required=True, minimum=0),
        _amount_field("payment_value"),
    ),
    key=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    "reviews",
    (
        _id_field("review_id"),
        _id_field("order_id", parent="shop_orders"),
        Field("review_score", "smallint", minimum=1, maximum=5),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIMESTAMP_TYPE),
        Field("review_answer_timestamp", TIMESTAMP_TYPE),
    ),
    record_id="review_record_id",
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", required=True, max_length=5),
        Field("geolocation_lat", "decimal(10,7)"),
        Field("geolocation_lng", "decimal(10,7)"),
        Field("geolocation_city"),
        Field("geolocation_state", max_length=2),
    ),
)

# In load order: every table comes after its parents.
SOURCE_TABLES = (
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    CATEGORIES,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    GEOLOCATION,
)

# Change feed of full order rows, with every order column as a string.
ORDER_UPDATES = TableSpec(
    "order_updates",
    (
        Field("update_id", "bigint"),
        Field("changed_at", TIMESTAMP_TYPE),
        Field("received_at", TIMESTAMP_TYPE),
        *(Field(name) for name in ORDERS.columns),
    ),
    key=("update_id",),
)

# Feed of small CSV files containing new reviews, one file per row.
REVIEW_FILES = TableSpec(
    "review_files",
    (Field("file_name"), Field("arrived_at", TIMESTAMP_TYPE), Field("content")),
    key=("file_name",),
)

# Segmentation input. Normally derived from orders, but may be supplied precomputed.
CUSTOMER_RFM = TableSpec(
    "customer_rfm",
    (
        Field(CUSTOMER_UNIQUE_ID),
        Field("recency", "int"),
        Field("frequency", "bigint"),
        Field("monetary", "decimal(20,2)"),
    ),
    key=(CUSTOMER_UNIQUE_ID,),
)

SPECS = {
    spec.name: spec
    for spec in (*SOURCE_TABLES, ORDER_UPDATES, REVIEW_FILES, CUSTOMER_RFM)
}
