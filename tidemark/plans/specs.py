"""Dataset specs of the shop's eight sources.

A spec says how a raw dataset becomes Silver: which text columns are trimmed,
which codes are upper-cased, which text is typed, and which rules a valid row
meets. A new source needs a new spec, not a new job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.operators.standardize import standardize
from tidemark.operators.validate import Rule, positive, required


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset is standardised and validated."""

    name: str
    source: str
    columns: tuple[str, ...]
    trim: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    key: str | None = None
    # Database sources: the integer key and the default number of ranges
    # for a parallel read.
    range_key: str | None = None
    ranges: int = 1

    def clean(self, raw: DataFrame) -> DataFrame:
        """Standardise a raw frame and select the spec's columns in order."""
        df = raw.select(*self.columns)
        return standardize(
            df,
            trim=self.trim,
            codes=self.codes,
            longs=self.longs,
            doubles=self.doubles,
            timestamps=self.timestamps,
        )

    def rules(self) -> list[Rule]:
        """The validation rules; their order is the order of reported reasons."""
        return required(*self.required) + [positive(c) for c in self.positive]

    @property
    def validated(self) -> bool:
        return bool(self.required or self.positive)


CUSTOMERS = DatasetSpec(
    name="customers",
    source="customers",
    columns=("customer_id", "full_name", "email", "country", "city", "created_at", "updated_at"),
    trim=("full_name", "email", "country", "city"),
    key="customer_id",
)

SUPPLIERS = DatasetSpec(
    name="suppliers",
    source="suppliers",
    columns=("supplier_id", "supplier_name", "country", "created_at"),
    trim=("supplier_name", "country"),
    key="supplier_id",
)

PRODUCTS = DatasetSpec(
    name="products",
    source="products",
    columns=(
        "product_id",
        "supplier_id",
        "sku",
        "product_name",
        "category",
        "unit_price",
        "unit_cost",
        "active",
    ),
    trim=("sku", "product_name", "category"),
    key="product_id",
)

ORDERS = DatasetSpec(
    name="orders",
    source="customer_orders",
    columns=("order_id", "customer_id", "order_ts", "status", "currency", "updated_at"),
    codes=("status", "currency"),
    key="order_id",
    range_key="order_id",
    ranges=8,
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    source="order_items",
    columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    key="order_item_id",
    range_key="order_item_id",
    ranges=12,
)

PAYMENTS = DatasetSpec(
    name="payments",
    source="payments",
    columns=(
        "payment_id",
        "order_id",
        "customer_id",
        "payment_ts",
        "amount",
        "currency",
        "payment_method",
        "payment_status",
        "transaction_ref",
    ),
    codes=("currency", "payment_method", "payment_status"),
    longs=("order_id", "customer_id"),
    doubles=("amount",),
    timestamps=("payment_ts",),
    required=("payment_id", "order_id", "customer_id", "payment_ts"),
    positive=("amount",),
    key="payment_id",
)

SHIPMENTS = DatasetSpec(
    name="shipments",
    source="shipments",
    columns=(
        "shipment_id",
        "order_id",
        "customer_id",
        "carrier",
        "tracking_number",
        "shipped_ts",
        "delivered_ts",
        "shipment_status",
    ),
    codes=("carrier", "shipment_status"),
    longs=("order_id", "customer_id"),
    timestamps=("shipped_ts", "delivered_ts"),
    required=("shipment_id", "order_id", "customer_id", "shipped_ts"),
    key="shipment_id",
)

WEB_EVENTS = DatasetSpec(
    name="web_events",
    source="web_events",
    columns=(
        "event_id",
        "event_ts",
        "event_type",
        "customer_id",
        "order_id",
        "product_id",
        "device",
        "session_id",
    ),
    trim=("event_type", "device"),
    timestamps=("event_ts",),
    required=("event_id", "customer_id", "product_id", "event_ts"),
    key="event_id",
)

DATABASE_SPECS = (CUSTOMERS, SUPPLIERS, PRODUCTS, ORDERS, ORDER_ITEMS)
FILE_SPECS = (PAYMENTS, SHIPMENTS, WEB_EVENTS)
ALL_SPECS = DATABASE_SPECS + FILE_SPECS
SPECS = {s.name: s for s in ALL_SPECS}
