"""Pin the null tokens, feed definitions and table schemas that the other tests import."""

from starloom.sources.decoders import MISSING_TOKENS
from starloom.sources.feeds import FEEDS
from starloom.warehouse.schema import TABLES

ADDRESS_COLUMNS = "street,state,city,country"


def test_missing_tokens():
    tokens = "|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#NA|#N/A|#N/A N/A"
    assert set(MISSING_TOKENS) == {
        *tokens.split("|"),
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    }


def test_feed_patterns_and_headers():
    headers = {
        f.pattern: ",".join(c.header or c.name for c in f.columns)
        for f in FEEDS.values()
    }
    assert headers == {
        "business/product_list*": "product_id,product_name,product_type,price",
        "customer_management/user_credit_card*": "user_id,name,credit_card_number,issuing_bank",
        "customer_management/user_data*": (
            f"user_id,name,creation_date,{ADDRESS_COLUMNS},birthdate,gender,device_address,user_type"
        ),
        "customer_management/user_job*": "user_id,name,job_title,job_level",
        "enterprise/merchant_data*": f"merchant_id,name,creation_date,{ADDRESS_COLUMNS},contact_number",
        "enterprise/order_with_merchant_data*": "order_id,merchant_id,staff_id",
        "enterprise/staff_data*": f"staff_id,name,job_level,{ADDRESS_COLUMNS},contact_number,creation_date",
        "marketing/campaign_data*": "campaign_id,campaign_name,campaign_description,discount",
        "marketing/transactional_campaign_data*": (
            "order_id,campaign_id,transaction_date,estimated_arrival,availed"
        ),
        "operations/line_item_data_prices*": "order_id,price,quantity",
        "operations/line_item_data_products*": "order_id,product_name,product_id",
        "operations/order_data*": "order_id,user_id,estimated arrival,transaction_date",
        "operations/order_delay*": "order_id,delay_minutes",
    }


def test_table_columns_and_keys():
    date_columns = "transaction_date,estimated_arrival"
    assert {spec.name: ",".join(spec.columns) for spec in TABLES} == {
        "dim_product": "product_id,product_name,product_type,price",
        "dim_customer": (
            f"user_id,name,creation_date,{ADDRESS_COLUMNS},birthdate,gender,device_address,user_type,"
            "job_title,job_level,credit_card_number,issuing_bank"
        ),
        "dim_merchant": f"merchant_id,name,creation_date,{ADDRESS_COLUMNS},contact_number",
        "dim_staff": f"staff_id,name,job_level,{ADDRESS_COLUMNS},contact_number,creation_date",
        "dim_campaign": "campaign_id,campaign_name,campaign_description,discount",
        "fact_orders": f"order_id,user_id,merchant_id,staff_id,{date_columns},delay_in_days",
        "fact_campaign_transactions": f"transaction_id,order_id,campaign_id,{date_columns},availed",
        "fact_line_items": "line_item_id,order_id,product_id,price,quantity",
    }
    assert all((spec.key or spec.serial) == next(iter(spec.columns)) for spec in TABLES)
    assert [
        [parent.name for parent in spec.parents] for spec in TABLES if spec.parents
    ] == [
        ["fact_orders", "dim_campaign"],
        ["fact_orders", "dim_product"],
    ]
