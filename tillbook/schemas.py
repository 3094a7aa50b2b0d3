"""Schemas for the shop's documents, files and reports."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_document_metadata(fields: StructType) -> StructType:
    """Add the metadata fields of every stored document, ``oid`` and ``created_at``, to the business fields."""
    return StructType(
        [
            StructField("oid", LONG),
            *fields,
            StructField("created_at", TimestampNTZType()),
        ]
    )


# See functions/money.py.
MONEY = make_schema(nearest=DOUBLE, exact=DecimalType(36, 18), rest=DOUBLE)

SALE_FIELDS = make_schema(
    id=TEXT, product=TEXT, quantity=INT, price=DOUBLE, date=TEXT, customer_id=TEXT
)
CUSTOMER_FIELDS = make_schema(id=TEXT, name=TEXT, email=TEXT, city=TEXT, age=INT)
COLLECTION_FIELDS = {"sales": SALE_FIELDS, "customers": CUSTOMER_FIELDS}

SALE_DOCUMENT = _with_document_metadata(SALE_FIELDS)
CUSTOMER_DOCUMENT = _with_document_metadata(CUSTOMER_FIELDS)

CSV_LINE = make_schema(file_id=LONG, line_no=LONG, line=TEXT)
JSON_FILE = make_schema(file_id=LONG, collection=TEXT, body=TEXT)
DEFAULT_FILE = make_schema(collection=TEXT, body=TEXT)
ERASURE_REQUEST = make_schema(
    request_id=LONG, customer_id=TEXT, requested_at=TimestampNTZType()
)
RESULT_LINE = make_schema(
    run_id=LONG, root_dir=TEXT, folder=TEXT, file_name=TEXT, line_no=LONG, line=TEXT
)

PRODUCT_REPORT = make_schema(
    product=TEXT,
    total_sales=LONG,
    total_quantity=LONG,
    avg_price=MONEY,
    total_revenue=MONEY,
)
CITY_REPORT = make_schema(city=TEXT, total_transactions=LONG, city_revenue=MONEY)
CITY_BUYERS_REPORT = StructType([*CITY_REPORT, StructField("unique_customers", LONG)])
CUSTOMER_REPORT = make_schema(
    customer_id=TEXT, purchase_count=LONG, customer_total=MONEY
)
