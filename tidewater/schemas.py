"""Record layouts of the raw inputs.

Every text layout is positional: no header, no quoting, no escaping. The field lists below are the
layouts the jobs parse; their order is the order of the fields in a line.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order export: 48 fields separated by '##', in line order, with the type each parses to.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("order_sn", "string"),
    ("state", "string"),
    ("goods_id", "bigint"),
    ("goods_name", "string"),
    ("goods_attr", "string"),
    ("goods_count", "int"),
    ("goods_total_amount", "double"),
    ("shop_discount", "double"),
    ("platform_discount", "double"),
    ("express_amount", "double"),
    ("express_type", "string"),
    ("express_name", "string"),
    ("installation_fee", "double"),
    ("home_delivery_fee", "double"),
    ("delivery_installation_fee", "double"),
    ("actual_amount", "double"),
    ("id_name", "string"),
    ("id_no", "string"),
    ("consignee", "string"),
    ("consignee_tel", "string"),
    ("is_err", "int"),
    ("country", "string"),
    ("province", "string"),
    ("city", "string"),
    ("area", "string"),
    ("street", "string"),
    ("order_time", "string"),
    ("confirm_time", "string"),
    ("agreed_delivery_time", "string"),
    ("actual_delivery_time", "string"),
    ("confirm_receipt_time", "string"),
    ("buy_tel", "string"),
    ("style_id", "string"),
    ("merchant_code_sku", "string"),
    ("merchant_code_goods", "string"),
    ("courier_number", "string"),
    ("customs_clearance_sn", "string"),
    ("pay_id", "string"),
    ("pay_type", "string"),
    ("is_free", "int"),
    ("after_sales_state", "int"),
    ("merchant_remark", "string"),
    ("buy_msg", "string"),
    ("is_offline_store", "int"),
    ("ctime", "string"),
    ("utime", "string"),
    ("remark", "string"),
]
ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]
ORDER_SEPARATOR = "##"

# Payment line: 8 comma-separated fields, all kept as strings.
PAYMENT_COLUMNS: list[str] = [
    "id", "type", "order_id", "bank_card", "card_type", "ctime", "utime", "remark",
]
PAYMENT_SEPARATOR = ","
# The payment fields attached to an order by the joins, in output order.
PAYMENT_ATTACHED: list[str] = [f"payment_{c}" for c in PAYMENT_COLUMNS[1:]]

# Traffic log: 11 tab-separated fields.
TRAFFIC_FIELDS: list[str] = [
    "ts_millis", "phone", "access_point", "ip", "host", "category",
    "up_packets", "down_packets", "up_bytes", "down_bytes", "status",
]
TRAFFIC_COUNTERS: list[str] = ["up_packets", "down_packets", "up_bytes", "down_bytes"]

# Product table of the relational database.
PRODUCT_COLUMNS: list[str] = ["id", "name", "model", "color", "price"]
PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

# A raw line table: source file, 1-based line number within it, and the line text.
LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("line", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])
ARRIVAL = ["file", "line"]
