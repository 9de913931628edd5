"""Table schemas and keys of the warehouse.

Every id is a 64-bit integer so row counts are never capped at 2^31.
Money is DECIMAL(19,2) and timestamps carry no zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 2)
MONEY_SQL = "decimal(19,2)"

FEED = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

STAGED = StructType(
    [
        StructField("id", LongType()),
        StructField("object_key", StringType()),
        StructField("object_value", StringType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("seq", LongType()),
        StructField("reason", StringType()),
        StructField("payload", StringType()),
    ]
)

CURSOR = StructType(
    [
        StructField("id", LongType()),
        StructField("layer", StringType()),
        StructField("workflow_key", StringType()),
        StructField("workflow_settings", StringType()),
        StructField("saved_at", TimestampNTZType()),
    ]
)

ADDRESSES = StructType([StructField("id", LongType()), StructField("address", StringType())])

COURIERS = StructType(
    [
        StructField("id", LongType()),
        StructField("courier_id", StringType()),
        StructField("name", StringType()),
    ]
)

ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("sum", MONEY),
    ]
)

DELIVERIES = StructType(
    [
        StructField("id", LongType()),
        StructField("delivery_id", StringType()),
        StructField("delivery_ts", TimestampNTZType()),
        StructField("rate", IntegerType()),
        StructField("tip_sum", MONEY),
    ]
)

FACTS = StructType(
    [
        StructField("id", LongType()),
        StructField("order_id", LongType()),
        StructField("courier_id", LongType()),
        StructField("address_id", LongType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("delivery_ts", TimestampNTZType()),
        StructField("rate", IntegerType()),
        StructField("sum", MONEY),
        StructField("tip_sum", MONEY),
    ]
)

FACT_COLUMNS = [f.name for f in FACTS.fields]

HELD = StructType(
    [
        StructField("id", LongType()),
        StructField("delivery_id", StringType()),
        StructField("courier_key", StringType()),
        StructField("order_missing", BooleanType()),
        StructField("courier_missing", BooleanType()),
        StructField("address_missing", BooleanType()),
    ]
)

INVALID_ROWS = StructType(
    [
        StructField("id", LongType()),
        StructField("errors", ArrayType(StringType())),
    ]
)

LEDGER = StructType(
    [
        StructField("courier_id", LongType()),
        StructField("courier_name", StringType()),
        StructField("settlement_year", IntegerType()),
        StructField("settlement_month", IntegerType()),
        StructField("orders_count", LongType()),
        StructField("orders_total_sum", MONEY),
        StructField("rate_avg", MONEY),
        StructField("order_processing_fee", MONEY),
        StructField("courier_order_sum", MONEY),
        StructField("courier_tips_sum", MONEY),
        StructField("courier_reward_sum", MONEY),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]

# Fields the source API documents for each feed, in the order it lists them.
COURIER_FIELDS = ["_id", "name"]
DELIVERY_FIELDS = [
    "order_id",
    "order_ts",
    "delivery_id",
    "courier_id",
    "address",
    "delivery_ts",
    "rate",
    "sum",
    "tip_sum",
]

# Staging key of each feed.
COURIER_KEY = "_id"
DELIVERY_KEY = "order_id"
