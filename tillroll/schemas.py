"""Column layouts of the receipt and receipt-item tables.

The order of the fields is the column order of the CSV exports, which the
positional readers rely on.
"""

from pyspark.sql import types as T

RECEIPT_FIELDS = [
    ("receipt_id", T.StringType()),
    ("store_name", T.StringType()),
    ("store_address", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_zip", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_number", T.IntegerType()),
    ("user_id", T.StringType()),
    ("scan_date", T.TimestampNTZType()),
    ("receipt_purchase_date", T.TimestampNTZType()),
    ("receipt_total", T.DoubleType()),
    ("receipt_item_count", T.IntegerType()),
    ("consumer_user_agent", T.StringType()),
    ("modify_date", T.TimestampNTZType()),
    ("digital_receipt", T.BooleanType()),
]

ITEM_FIELDS = [
    ("rewards_receipt_id", T.StringType()),
    ("item_index", T.IntegerType()),
    ("receipt_description", T.StringType()),
    ("barcode_orig", T.StringType()),
    ("barcode", T.StringType()),
    ("quantity", T.IntegerType()),
    ("item_price", T.DoubleType()),
    ("discounted_price", T.DoubleType()),
    ("weight", T.DoubleType()),
    ("rewards_group", T.StringType()),
    ("brand", T.StringType()),
    ("category", T.StringType()),
    ("product_name", T.StringType()),
]

RECEIPT_COLUMNS = [name for name, _ in RECEIPT_FIELDS]
ITEM_COLUMNS = [name for name, _ in ITEM_FIELDS]


def struct_of(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECEIPTS_SCHEMA = struct_of(RECEIPT_FIELDS)
RECEIPT_ITEMS_SCHEMA = struct_of(ITEM_FIELDS)

# Raw upload tables: one row per text line of an uploaded CSV file.
UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
