"""Explicit schemas of the tables the jobs read and write.

Nothing is inferred: a scan with a fixed schema plans the same way on every
run and lets Parquet prune columns the job does not use.
"""

from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("request_body", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

SHOPS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("api_url", T.StringType()),
    T.StructField("cdn_url", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("locales", T.ArrayType(T.StringType())),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("refresh_supported", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# The stored catalog table: prices as text with two decimals, blanks for nulls.
STORED_PRODUCTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("old_price", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("found_on", T.StringType()),
    T.StructField("specs", T.StringType()),
    T.StructField("insert_date", T.TimestampType()),
    T.StructField("update_date", T.TimestampType()),
])

STORED_COLUMNS = [f.name for f in STORED_PRODUCTS.fields]

PRICE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("old_price", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

IMAGE_STORE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

CATALOG_SNAPSHOTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("old_price", T.StringType()),
    T.StructField("discount", T.StringType()),
])

SEED_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MONEY = T.DecimalType(18, 2)

# Columns of a built catalog row, in catalog order.
CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("old_price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("found_on", T.StringType()),
    T.StructField("specs", T.StringType()),
    T.StructField("insert_date", T.TimestampType()),
    T.StructField("update_date", T.TimestampType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# Columns every shop's catalog job returns (before conforming).
SHOP_PRODUCT_COLUMNS = ["site", "url", "ean", "name", "brand_name", "category", "sub_category",
                        "price", "old_price", "currency", "discount", "image_url", "found_on", "specs"]
