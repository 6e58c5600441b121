"""Explicit schemas of the extract, staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The eighteen columns of a deal workbook, in their usual header order.
WORKBOOK_COLUMNS = [
    "Deal_ID",
    "Deal_Created_Date",
    "Won_Time",
    "Deal_Value",
    "Product_Name",
    "Product_Amount",
    "Product_Quantity",
    "Owner_Id",
    "Owner",
    "Status_Id",
    "Status",
    "Organization_ID",
    "Won_Deals",
    "Lost_Deals",
    "Lost_Reason",
    "Region",
    "Employee_Count",
    "Industry",
]

# Decoded workbook rows: one row per data row, with the decoder's file metadata.
DEAL_ROWS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("file_row", T.LongType(), False),
        T.StructField("Deal_ID", T.LongType()),
        T.StructField("Deal_Created_Date", T.StringType()),
        T.StructField("Won_Time", T.StringType()),
        T.StructField("Deal_Value", T.DoubleType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Product_Amount", T.DoubleType()),
        T.StructField("Product_Quantity", T.LongType()),
        T.StructField("Owner_Id", T.StringType()),
        T.StructField("Owner", T.StringType()),
        T.StructField("Status_Id", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Organization_ID", T.StringType()),
        T.StructField("Won_Deals", T.LongType()),
        T.StructField("Lost_Deals", T.LongType()),
        T.StructField("Lost_Reason", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Employee_Count", T.StringType()),
        T.StructField("Industry", T.StringType()),
    ]
)

EXTRACT_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("sheet_name", T.StringType(), False),
        T.StructField("header", T.ArrayType(T.StringType()), False),
        T.StructField("n_bytes", T.LongType(), False),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("extract_folder", T.StringType(), False),
        T.StructField("requested_date", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("staging_raw_id", T.LongType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("Deal_ID", T.LongType()),
        T.StructField("Deal_Created_Date", T.TimestampNTZType()),
        T.StructField("Won_Time", T.TimestampNTZType()),
        T.StructField("Deal_Value", MONEY),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Product_Amount", MONEY),
        T.StructField("Product_Quantity", T.LongType()),
        T.StructField("Owner_Id", T.StringType()),
        T.StructField("Owner", T.StringType()),
        T.StructField("Status_Id", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Organization_ID", T.StringType()),
        T.StructField("Won_Deals", T.LongType()),
        T.StructField("Lost_Deals", T.LongType()),
        T.StructField("Lost_Reason", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Employee_Count", T.StringType()),
        T.StructField("Industry", T.StringType()),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING.fields]

# Published columns of each warehouse table. Stored tables also carry
# ``batch_date``, the ingestion date of the load that inserted the row.
DIM_OWNERS_COLUMNS = ["Owner_ID_SK_PK", "Owner_ID_NK", "Owner"]
DIM_STATUS_COLUMNS = ["Status_ID_SK_PK", "Status_ID_NK", "Status"]
DIM_ORGANIZATIONS_COLUMNS = [
    "Organization_ID_SK_PK",
    "Organization_ID_NK",
    "Won_Deals",
    "Lost_Deals",
    "Region",
    "Employee_Count",
    "Industry",
]
DIM_PRODUCTS_COLUMNS = ["Product_SK_PK", "Product"]
DIM_DATE_COLUMNS = [
    "Date_SK_PK",
    "Full_Date",
    "Year",
    "Quarter",
    "Month",
    "Day",
    "Day_Name",
    "Month_Name",
    "Week",
    "Is_Weekend",
]
FACT_COLUMNS = [
    "Deal_ID_SK_PK",
    "Deal_ID_NK",
    "Product_Amount",
    "Product_Quantity",
    "Deal_Value",
    "Won_Time",
    "Deal_Created_Date",
    "Lost_Reason",
    "Organization_SK",
    "Owner_ID_FK",
    "Status_ID_FK",
    "Date_FK",
]
FACT_DDL = (
    "Deal_ID_SK_PK long, Deal_ID_NK long, Product_Amount decimal(18,2), Product_Quantity long, "
    "Deal_Value decimal(18,2), Won_Time date, Deal_Created_Date date, Lost_Reason string, "
    "Organization_SK long, Owner_ID_FK long, Status_ID_FK long, Date_FK long"
)
BRIDGE_COLUMNS = ["Deal_ID_FK", "Product_ID_FK"]

PREDICTION_FIELDS = [
    T.StructField("Predicted_Deal_Value", T.DoubleType()),
    T.StructField("Predicted_Won_Time", T.DateType()),
    T.StructField("Prediction_Model", T.StringType()),
    T.StructField("Prediction_Timestamp", T.TimestampType()),
]

FORECAST_TABLE = T.StructType(
    [
        T.StructField("Prediction_Model", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("Predicted_Won_Time", T.DateType()),
        T.StructField("Predicted_Deal_Value", T.DoubleType()),
        T.StructField("Prediction_Timestamp", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)
