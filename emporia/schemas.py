"""Column registries of the shop warehouse.

All business values arrive as text from the capture and logging tools, so the
registries are lists of column names; typed columns are listed with their
Spark SQL type where a layer changes it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The shop database the change capture reads.
SHOP_DATABASE = "shopdb"

# Column lists of the 47 tables of the shop database, as the capture tool
# publishes them (spellings such as ``feight_fee`` are the real column names).
SHOP_TABLES: dict[str, list[str]] = {
    "activity_info": ["id", "activity_name", "activity_type", "activity_desc", "start_time", "end_time", "create_time"],
    "activity_rule": ["id", "activity_id", "activity_type", "condition_amount", "condition_num", "benefit_amount", "benefit_discount", "benefit_level"],
    "activity_sku": ["id", "activity_id", "sku_id", "create_time"],
    "base_attr_info": ["id", "attr_name", "category_id", "category_level"],
    "base_attr_value": ["id", "value_name", "attr_id"],
    "base_category1": ["id", "name"],
    "base_category2": ["id", "name", "category1_id"],
    "base_category3": ["id", "name", "category2_id"],
    "base_category_view": ["id", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name"],
    "base_dic": ["id", "dic_name", "parent_code", "create_time", "operate_time"],
    "base_frontend_param": ["id", "code", "delete_id"],
    "base_province": ["id", "name", "region_id", "area_code", "iso_code", "iso_3166_2"],
    "base_region": ["id", "region_name"],
    "base_sale_attr": ["id", "name"],
    "base_trademark": ["id", "tm_name", "logo_url"],
    "cart_info": ["id", "user_id", "sku_id", "cart_price", "sku_num", "img_url", "sku_name", "is_checked", "create_time", "operate_time", "is_ordered", "order_time", "source_type", "source_id"],
    "cms_banner": ["id", "title", "image_url", "link_url", "sort"],
    "comment_info": ["id", "user_id", "nick_name", "head_img", "sku_id", "spu_id", "order_id", "appraise", "comment_txt", "create_time", "operate_time"],
    "coupon_info": ["id", "coupon_name", "coupon_type", "condition_amount", "condition_num", "activity_id", "benefit_amount", "benefit_discount", "create_time", "range_type", "limit_num", "taken_count", "start_time", "end_time", "operate_time", "expire_time", "range_desc"],
    "coupon_range": ["id", "coupon_id", "range_type", "range_id"],
    "coupon_use": ["id", "coupon_id", "user_id", "order_id", "coupon_status", "get_time", "using_time", "used_time", "expire_time"],
    "favor_info": ["id", "user_id", "sku_id", "spu_id", "is_cancel", "create_time", "cancel_time"],
    "financial_sku_cost": ["id", "sku_id", "sku_name", "busi_date", "is_lastest", "sku_cost", "create_time"],
    "order_detail": ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time", "source_type", "source_id", "split_total_amount", "split_activity_amount", "split_coupon_amount"],
    "order_detail_activity": ["id", "order_id", "order_detail_id", "activity_id", "activity_rule_id", "sku_id", "create_time"],
    "order_detail_coupon": ["id", "order_id", "order_detail_id", "coupon_id", "coupon_use_id", "sku_id", "create_time"],
    "order_info": ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way", "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time", "operate_time", "expire_time", "process_status", "tracking_no", "parent_order_id", "img_url", "province_id", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee", "feight_fee_reduce", "refundable_time"],
    "order_refund_info": ["id", "user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount", "refund_reason_type", "refund_reason_txt", "refund_status", "create_time"],
    "order_status_log": ["id", "order_id", "order_status", "operate_time"],
    "payment_info": ["id", "out_trade_no", "order_id", "user_id", "payment_type", "trade_no", "total_amount", "subject", "payment_status", "create_time", "callback_time", "callback_content"],
    "refund_payment": ["id", "out_trade_no", "order_id", "sku_id", "payment_type", "trade_no", "total_amount", "subject", "refund_status", "create_time", "callback_time", "callback_content"],
    "seckill_goods": ["id", "spu_id", "sku_id", "sku_name", "sku_default_img", "price", "cost_price", "create_time", "check_time", "status", "start_time", "end_time", "num", "stock_count", "sku_desc"],
    "sku_attr_value": ["id", "attr_id", "value_id", "sku_id", "attr_name", "value_name"],
    "sku_image": ["id", "sku_id", "img_name", "img_url", "spu_img_id", "is_default"],
    "sku_info": ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id", "sku_default_img", "is_sale", "create_time"],
    "sku_sale_attr_value": ["id", "sku_id", "spu_id", "sale_attr_value_id", "sale_attr_id", "sale_attr_name", "sale_attr_value_name"],
    "spu_image": ["id", "spu_id", "img_name", "img_url"],
    "spu_info": ["id", "spu_name", "description", "category3_id", "tm_id"],
    "spu_poster": ["id", "spu_id", "img_name", "img_url", "create_time", "update_time", "is_deleted"],
    "spu_sale_attr": ["id", "spu_id", "base_sale_attr_id", "sale_attr_name"],
    "spu_sale_attr_value": ["id", "spu_id", "base_sale_attr_id", "sale_attr_value_name", "sale_attr_name"],
    "user_address": ["id", "user_id", "province_id", "user_address", "consignee", "phone_num", "is_default"],
    "user_info": ["id", "login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img", "user_level", "birthday", "gender", "create_time", "operate_time", "status"],
    "ware_info": ["id", "name", "address", "areacode"],
    "ware_order_task": ["id", "order_id", "consignee", "consignee_tel", "delivery_address", "order_comment", "payment_way", "task_status", "order_body", "tracking_no", "create_time", "ware_id", "task_comment"],
    "ware_order_task_detail": ["id", "sku_id", "sku_name", "sku_num", "task_id", "refund_status"],
    "ware_sku": ["id", "sku_id", "warehouse_id", "stock", "stock_name", "stock_locked"],
}

# Change types a change row may carry; anything else is not a row change.
CHANGE_TYPES = ["INSERT", "UPDATE", "DELETE"]

# Landed message tables: one row per message as it arrived from a topic.
LANDED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Raw flat tracking events, in landing column order.  Columns from ``lib`` on
# are presets of the tracking tool.
ACTION_LOG_COLUMNS = [
    "event", "user_id", "distinct_id", "time", "app_name", "commodity_id", "commodity_name",
    "commodity_quantity", "is_login", "is_vip", "page_title", "page_type", "platform_type",
    "store_id", "store_name", "supplier_id", "supplier_name", "room_id", "room_name", "vip_level",
    "lib", "app_version", "browser", "browser_version", "carrier", "province", "city", "country",
    "os", "os_version", "model", "wifi", "utm_campaign", "utm_content", "utm_matching_type",
    "utm_medium", "utm_source", "utm_term", "url", "referrer", "scene",
]

# The tracking tool's own fields; in its messages their names have a leading "$".
PRESET_COLUMNS = ACTION_LOG_COLUMNS[ACTION_LOG_COLUMNS.index("lib"):]

ACTION_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ACTION_LOG_COLUMNS])

# The normalised event fact shared by the action, exposure and page-view logs.
EVENT_FACT_COLUMNS = [
    "event", "event_name", "user_id", "distinct_id", "event_time", "event_time_stamp", "app_name",
    "app_version", "is_login", "is_vip", "wifi", "page_title", "page_type", "platform_type",
    "store_id", "store_name", "supplier_id", "supplier_name", "room_id", "room_name", "vip_level",
    "lib", "browser", "browser_version", "carrier", "province", "city", "country", "os",
    "os_version", "model", "utm_campaign", "utm_content", "utm_matching_type", "utm_medium",
    "utm_source", "utm_term", "url", "referrer", "scene", "spu_id", "spu_name", "spu_quantity",
]

EVENT_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Device fields of the ``common`` object of an app log record.
APP_COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"]

# Columns of the order/line interval join, in output order.
ORDER_JOIN_COLUMNS = [
    "ts", "detail_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price", "source_type",
    "province_id", "user_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_total_amount",
    "split_activity_amount", "split_coupon_amount", "create_time", "operate_time", "expire_time",
    "dt",
]

# The 37 columns of the wide order fact, in output order.
ORDER_FACT_COLUMNS = [
    "ts", "detail_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price", "source_type",
    "province_id", "user_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_total_amount",
    "split_activity_amount", "split_coupon_amount", "create_time", "operate_time", "expire_time",
    "coupon_id", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_birthday", "user_gender", "user_login_name", "spu_id", "tm_id",
    "category3_id", "spu_name", "tm_name", "category3_name", "dt",
]

# Money columns of the wide order fact, held as doubles.
ORDER_MONEY_COLUMNS = [
    "order_price", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_total_amount", "split_activity_amount",
    "split_coupon_amount",
]

ORDER_FACT_SCHEMA = T.StructType(
    [T.StructField("ts", T.LongType())]
    + [
        T.StructField(c, T.DoubleType() if c in ORDER_MONEY_COLUMNS else T.StringType())
        for c in ORDER_FACT_COLUMNS[1:]
    ]
)
