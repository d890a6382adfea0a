"""Schemas of the raw inputs and of the tables the jobs maintain."""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

MONEY = DecimalType(18, 2)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


APP_POSTS = _s(
    ("request_id", LongType()), ("collector", StringType()), ("received_at", TimestampType()),
    ("delivered_at", TimestampType()), ("body", StringType()),
)

ORDER_CHANGES = _s(
    ("order_id", LongType()), ("user_id", LongType()), ("province_id", IntegerType()),
    ("order_status", StringType()), ("total_amount", MONEY), ("payment_way", StringType()),
    ("consignee", StringType()), ("consignee_tel", StringType()), ("delivery_address", StringType()),
    ("order_comment", StringType()), ("create_time", TimestampType()), ("operate_time", TimestampType()),
    ("change_type", StringType()), ("captured_at", TimestampType()),
)

ORDER_LINE_CHANGES = _s(
    ("detail_id", LongType()), ("order_id", LongType()), ("sku_id", LongType()), ("order_price", MONEY),
    ("sku_num", IntegerType()), ("create_time", TimestampType()), ("captured_at", TimestampType()),
)

MEMBER_CHANGES = _s(
    ("user_id", LongType()), ("login_name", StringType()), ("nick_name", StringType()), ("gender", StringType()),
    ("birthday", DateType()), ("user_level", IntegerType()), ("email", StringType()), ("province_id", IntegerType()),
    ("create_time", TimestampType()), ("operate_time", TimestampType()), ("change_type", StringType()),
    ("captured_at", TimestampType()),
)

SKU_CATALOG = _s(
    ("sku_id", LongType()), ("spu_id", LongType()), ("tm_id", LongType()), ("category3_id", LongType()),
    ("sku_name", StringType()), ("sku_desc", StringType()), ("price", MONEY), ("weight_kg", DoubleType()),
    ("is_sale", BooleanType()), ("create_time", TimestampType()),
)

CATEGORY_TREE = _s(
    ("category3_id", LongType()), ("category3_name", StringType()), ("category2_id", LongType()),
    ("category2_name", StringType()), ("category1_id", LongType()), ("category1_name", StringType()),
)

PROVINCES = _s(
    ("province_id", IntegerType()), ("province_name", StringType()), ("area_code", StringType()),
    ("region_name", StringType()), ("iso_code", StringType()),
)

RAW_TABLES = {
    "app_posts": APP_POSTS,
    "order_changes": ORDER_CHANGES,
    "order_line_changes": ORDER_LINE_CHANGES,
    "member_changes": MEMBER_CHANGES,
    "sku_catalog": SKU_CATALOG,
    "category_tree": CATEGORY_TREE,
    "provinces": PROVINCES,
}

# Typed startup record and the daily-active table (one row per logdate, mid).
DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "logdate", "loghour", "ts"]
DAU = _s(
    ("mid", StringType()), ("uid", StringType()), ("appid", StringType()), ("area", StringType()),
    ("os", StringType()), ("ch", StringType()), ("type", StringType()), ("vs", StringType()),
    ("logdate", StringType()), ("loghour", StringType()), ("ts", LongType()),
)

ORDER_COLUMNS = [
    "order_id", "user_id", "province_id", "order_status", "total_amount", "payment_way", "create_time",
    "operate_time", "create_date", "create_hour",
]

MEMBER_COLUMNS = [
    "user_id", "login_name", "nick_name", "gender", "birthday", "user_level", "email", "province_id",
    "create_time", "operate_time",
]

SALE_DETAIL_COLUMNS = [
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "order_price", "sku_name", "sku_tm_id",
    "sku_category1_id", "sku_category2_id", "sku_category3_id", "sku_category1_name", "sku_category2_name",
    "sku_category3_name", "spu_id", "sku_num", "order_count", "order_amount", "dt",
]

# Stored order and member tables keep the version's capture time for merges.
ORDER_STORED = _s(
    ("order_id", LongType()), ("user_id", LongType()), ("province_id", IntegerType()),
    ("order_status", StringType()), ("total_amount", MONEY), ("payment_way", StringType()),
    ("create_time", TimestampType()), ("operate_time", TimestampType()), ("create_hour", StringType()),
    ("captured_at", TimestampType()), ("create_date", StringType()),
)
MEMBER_STORED = _s(
    ("user_id", LongType()), ("login_name", StringType()), ("nick_name", StringType()), ("gender", StringType()),
    ("birthday", DateType()), ("user_level", IntegerType()), ("email", StringType()), ("province_id", IntegerType()),
    ("create_time", TimestampType()), ("operate_time", TimestampType()), ("captured_at", TimestampType()),
    ("bucket", IntegerType()),
)
LINE_STORED = _s(
    ("detail_id", LongType()), ("order_id", LongType()), ("sku_id", LongType()), ("order_price", MONEY),
    ("sku_num", IntegerType()), ("create_time", TimestampType()), ("captured_at", TimestampType()),
    ("create_date", StringType()),
)

# The daily-active table as stored keeps the winning request id for tie-breaks in merges.
DAU_STORED = StructType(DAU.fields + [StructField("request_id", LongType(), True)])
