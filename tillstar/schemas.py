"""Schemas, keys and sheet header mappings for the shop's tables.

String columns declare their maximum length with ``VarcharType``. The load jobs enforce it; Spark does not.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {
        field.name: (
            StringType() if isinstance(field.dataType, VarcharType) else field.dataType
        )
        for field in schema
    }


def strip_varchar_lengths(schema: StructType) -> StructType:
    """Return ``schema`` with ``VarcharType`` replaced by ``StringType``, as Spark's readers and casts require."""
    return _build_schema(**_get_column_types(schema))


ORDER_KEY = ["order_id", "customer_id", "order_date"]
LINE_KEY = [*ORDER_KEY, "sku_id"]

# A transaction row mixes two grains: line-level amounts, and order-level amounts repeated on each line.
LINE_AMOUNTS = ["sales", "quantity", "return_q"]
ORDER_AMOUNTS = ["net_sales", "shipping_fee", "total"]

_ORDER_KEY_TYPES = {
    "order_id": VarcharType(20),
    "customer_id": VarcharType(255),
    "order_date": DateType(),
}
_LINE_AMOUNT_TYPES = {
    "sales": IntegerType(),
    "quantity": ShortType(),
    "return_q": ShortType(),
}
_ORDER_AMOUNT_TYPES = {
    "net_sales": IntegerType(),
    "shipping_fee": IntegerType(),
    "total": IntegerType(),
}

TRANSACTIONS = _build_schema(
    **_ORDER_KEY_TYPES,
    sku_id=VarcharType(20),
    **_LINE_AMOUNT_TYPES,
    **_ORDER_AMOUNT_TYPES,
)
SALES_BY_SKU = _build_schema(
    **_ORDER_KEY_TYPES,
    sku_id=VarcharType(20),
    **_LINE_AMOUNT_TYPES,
    promotion=FloatType(),
)
TOTAL_BY_ORDER = _build_schema(
    **_ORDER_KEY_TYPES,
    **_LINE_AMOUNT_TYPES,
    **_ORDER_AMOUNT_TYPES,
    promotion=FloatType(),
)
DIM_SKU = _build_schema(
    sku_id=VarcharType(20),
    sku_name=VarcharType(255),
    sku_brand=VarcharType(10),
    item_id=VarcharType(20),
)
DIM_DATE = _build_schema(
    date_id=DateType(),
    date_year=IntegerType(),
    date_month=IntegerType(),
    date_monthname=VarcharType(5),
    date_day=IntegerType(),
    date_dayname=VarcharType(5),
)

# The star schema, dimensions first: each table's columns and primary key.
MART_TABLES = {
    "dim_date": DIM_DATE,
    "dim_sku": DIM_SKU,
    "sales_by_sku": SALES_BY_SKU,
    "total_by_order": TOTAL_BY_ORDER,
}
PRIMARY_KEYS = {
    "dim_date": ["date_id"],
    "dim_sku": ["sku_id"],
    "sales_by_sku": LINE_KEY,
    "total_by_order": ORDER_KEY,
}
DIMENSIONS = ("dim_date", "dim_sku")
FACTS = ("sales_by_sku", "total_by_order")

# Source tables ingested incrementally from files.
ORDER_LINES = _build_schema(
    line_id=LongType(), **_get_column_types(TRANSACTIONS), loaded_at=TimestampNTZType()
)
PRODUCT_SHEET = _build_schema(
    row_id=LongType(),
    sku_id=StringType(),
    sku_name=StringType(),
    brand=StringType(),
    item_id=StringType(),
    category=StringType(),
    uploaded_at=TimestampNTZType(),
)
WORKBOOKS = _build_schema(
    workbook_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampNTZType(),
    content=BinaryType(),
)
SEARCH_PAGES = _build_schema(
    page_id=LongType(),
    url=StringType(),
    captured_at=TimestampNTZType(),
    html=StringType(),
)

# Header-to-column mappings for a workbook's two sheets.
TRANSACTION_HEADERS = {
    "order_id": "order_id",
    "customer": "customer_id",
    "order_date": "order_date",
    "sku_id": "sku_id",
    "sales": "sales",
    "จำนวน": "quantity",
    "Returned quantity": "return_q",
    "ต้นทุนขายหักคูปองและcoin": "net_sales",
    "ค่าจัดส่งที่ชำระโดยผู้ซื้อ": "shipping_fee",
    "total": "total",
}
PRODUCT_HEADERS = {
    "sku_id": "sku_id",
    "sku_name": "sku_name",
    "brand": "sku_brand",
    "item_id": "item_id",
}

# Header-to-column mapping for transaction sheets uploaded as a table.
TRANSACTION_SHEET_HEADERS = {
    "order_id": "order_id",
    "customer": "customer_id",
    "order_date": "order_date",
    "sku_id": "sku_id",
    "sales": "sales",
    "quantity": "quantity",
    "returned_quantity": "return_q",
    "net_sales": "net_sales",
    "shipping_fee": "shipping_fee",
    "total": "total",
}

# Required fields of a product row. The category is required even though it is never loaded.
PRODUCT_CELLS = [*PRODUCT_HEADERS, "category"]
