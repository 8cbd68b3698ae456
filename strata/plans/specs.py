"""Table specifications: silver column types and source names of each landed table.

The silver types are the configuration the bronze-to-silver merge applies
(one entry per column; columns not listed stay text).  The same mapping can
be produced from the data by type inference and written as a type config.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """Columns and silver types of one landed table."""

    name: str
    types: dict[str, str]
    drop: tuple[str, ...] = ()
    modified_column: str | None = "lastmodifieddate"
    run_column: str = "execution_date"
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)


TRANSACTION = TableSpec(
    name="transaction",
    types={
        "id": "bigint", "tranid": "string", "type": "string", "abbrevtype": "string", "trandate": "date",
        "entity": "bigint", "status": "string", "memo": "string", "createddate": "date",
        "lastmodifieddate": "date", "source": "string", "currency": "bigint", "location": "bigint",
        "posting": "boolean", "voided": "boolean", "foreigntotal": "double", "exchangerate": "double",
        "probability": "double", "custbody_channel": "string",
    },
    drop=("links",),
)

ITEM = TableSpec(
    name="item",
    types={
        "id": "bigint", "itemid": "string", "displayname": "string", "itemtype": "string", "subtype": "string",
        "islotitem": "boolean", "isserialitem": "boolean", "isinactive": "boolean", "cost": "double",
        "averagecost": "double", "createddate": "date", "lastmodifieddate": "date", "quantityonhand": "double",
        "quantitycommitted": "double", "quantityavailable": "double", "reorderpoint": "double",
        "preferredlocation": "bigint",
    },
)

INVENTORY_BALANCE = TableSpec(
    name="inventorybalance",
    types={
        "item": "bigint", "location": "bigint", "binnumber": "string", "inventorynumber": "string",
        "inventorystatus": "bigint", "quantityonhand": "double", "quantitycommitted": "double",
        "quantityavailable": "double", "quantityonorder": "double", "quantitypicked": "double",
        "createddate": "date", "lastmodifieddate": "date",
    },
)

# Landed file of each ERP table, by silver table name.
LANDING_FILES = {
    "transaction": "erp_transaction",
    "transactionline": "erp_transaction_line",
    "item": "erp_item",
    "inventorybalance": "erp_inventory_balance",
    "bom": "erp_bom",
    "bomrevision": "erp_bom_revision",
    "bomrevisioncomponentmember": "erp_bom_component",
    "bomassembly": "erp_bom_assembly",
}

ERP_TABLES = tuple(LANDING_FILES.values())
CDC_TABLES = ("cdc_customer", "cdc_product", "cdc_order", "cdc_order_line")

# The five transaction subtypes extracted to bronze, one bronze table each.
TRANSACTION_SUBTYPES = ("SalesOrd", "CustInvc", "CustPymt", "PurchOrd", "Opprtnty")

# The eleven transaction columns of the bronze manifest.
TRANSACTION_MANIFEST = ("id", "tranid", "trandate", "entity", "status", "memo", "createddate",
                        "lastmodifieddate", "source", "currency", "location")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
