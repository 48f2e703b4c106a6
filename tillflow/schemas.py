"""Table schemas, each declared once.

The raw sales report has 24 columns that are always read as nullable strings
and bound by position; the landing metadata adds where a row came from.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sales report's own column names, in the order the export writes them.
REPORT_COLUMNS = [
    "index", "Order_ID", "Date", "Status", "Fulfilment", "Sales_Channel",
    "ship_service_level", "Style", "SKU", "Category", "Size", "ASIN",
    "Courier_Status", "Qty", "currency", "Amount", "ship_city", "ship_state",
    "ship_postal_code", "ship_country", "promotion_ids", "B2B", "fulfilled_by",
    "Unnamed_22",
]

# Where a landed row came from: the batch file and the time that file landed.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

BRONZE_SCHEMA = StructType([StructField(c, StringType(), True) for c in REPORT_COLUMNS])

LANDED_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [StructField("source_file", StringType(), True), StructField("landed_at", TimestampType(), True)]
)

SILVER_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("Order_ID", StringType()),
    StructField("Order_Date", DateType()),
    StructField("Order_Status", StringType()),
    StructField("Fulfilment", StringType()),
    StructField("Sales_Channel", StringType()),
    StructField("Ship_Status", StringType()),
    StructField("Style", StringType()),
    StructField("SKU", StringType()),
    StructField("Category", StringType()),
    StructField("Size", StringType()),
    StructField("ASIN", StringType()),
    StructField("Delivery_Status", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("Currency", StringType()),
    StructField("Amount", DoubleType()),
    StructField("Ship_City", StringType()),
    StructField("Ship_State", StringType()),
    StructField("Ship_Postal_Code", StringType()),
    StructField("Ship_Country", StringType()),
    StructField("B2B", StringType()),
    StructField("Price", DoubleType()),
])

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Gold star schema: four dimensions and one fact, all projections of silver.
# Each entry maps the gold column to the silver column it is taken from.
GOLD_TABLES = {
    "dim_orders": [
        ("Order_ID", "Order_ID"), ("Order_Date", "Order_Date"), ("Order_Status", "Order_Status"),
        ("Fulfilment", "Fulfilment"), ("Sales_Channel", "Sales_Channel"), ("B2B", "B2B"),
        ("Currency", "Currency"),
    ],
    "dim_itens": [
        ("SKU", "SKU"), ("Style", "Style"), ("Category", "Category"), ("Size", "Size"),
        ("ASIN", "ASIN"), ("Price", "Price"),
    ],
    "dim_shipments": [
        ("Order_ID", "Order_ID"), ("Ship_Status", "Ship_Status"), ("Ship_City", "Ship_City"),
        ("Ship_State", "Ship_State"), ("Ship_Postal_Code", "Ship_Postal_Code"),
        ("Ship_Country", "Ship_Country"),
    ],
    "dim_delivery": [("Order_ID", "Order_ID"), ("Delivery_Status", "Delivery_Status")],
    "fact_transactions": [
        ("Transaction_ID", "id"), ("Order_ID", "Order_ID"), ("SKU", "SKU"),
        ("Quantity", "Quantity"), ("Amount", "Amount"),
    ],
}

# Column comments of the published gold tables.
GOLD_COMMENTS = {
    "Order_ID": "Order identifier",
    "Transaction_ID": "Order line identifier",
    "SKU": "Stock keeping unit",
    "Price": "Unit price of the line",
    "Amount": "Line amount in rupees",
    "Quantity": "Units on the line",
    "Order_Date": "Day the order was placed",
    "Order_Status": "Status of the whole order",
    "Fulfilment": "Who ships the order: the marketplace or the merchant",
    "Sales_Channel": "Channel the order came through",
    "B2B": "Whether a business placed the order",
    "Currency": "Currency of the line amount",
    "Style": "Design code that the item belongs to",
    "Category": "Kind of garment",
    "Size": "Garment size",
    "ASIN": "Marketplace listing code",
    "Ship_Status": "Service level of the delivery",
    "Ship_City": "Destination city",
    "Ship_State": "Destination state, with codes written out",
    "Ship_Postal_Code": "Destination postal code",
    "Ship_Country": "Destination country code",
    "Delivery_Status": "Status that the courier reports for the line",
}

BRONZE_TABLE = ("sales_bronze", "tb_amz_sales_report")
SILVER_TABLE = ("sales_silver", "tb_amz_sales_report")
GOLD_NAMESPACE = "sales_gold"
