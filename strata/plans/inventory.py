"""Inventory, ledger and bill-of-materials reports over the landed ERP tables.

These reports read the landed text directly.  "Current" rows are picked per
key with one partial aggregation (see ``operators.relational.latest_per_key``),
so the hot item and the hot entity are reduced on the map side.  Line-level
work joins lines to the current header of their transaction on the exact id
text; quantities are summed as exact decimals so totals do not depend on the
order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.values import parse_date, to_double
from strata.operators.graph import path_totals
from strata.operators.relational import (any_nonzero, latest_per_key, money_sum, top_k,
                                         where_flags, with_lookup)
from strata.plans.specs import read_table

AS_OF = "2025-06-30"

ITEM_COLUMNS = ("id", "itemid", "displayname", "itemtype", "subtype", "islotitem", "isserialitem", "isinactive",
                "cost", "averagecost", "createddate", "lastmodifieddate", "quantityonhand", "quantitycommitted",
                "quantityavailable", "reorderpoint", "preferredlocation")
LINE_COLUMNS = ("transaction", "linesequencenumber", "item", "location", "quantity", "isinventoryaffecting")
HEADER_COLUMNS = ("type", "trandate", "entity", "posting", "voided")
POSITION_KEY = ("item", "location", "binnumber", "inventorynumber", "inventorystatus")


# ---------------------------------------------------------------- current rows of landed text

def current_items(items: DataFrame) -> DataFrame:
    """Current row per item id: latest modified date, then run, then greatest displayname and itemid."""
    order = [parse_date("lastmodifieddate"), F.col("execution_date"), F.col("displayname"), F.col("itemid")]
    return latest_per_key(items, ["id"], order, ["id", *ITEM_COLUMNS[1:]])


def current_headers(headers: DataFrame) -> DataFrame:
    """Current landed header per transaction id text (modified date, run, then memo, status, foreigntotal)."""
    order = [parse_date("lastmodifieddate"), F.col("execution_date"), F.col("memo"), F.col("status"),
             F.col("foreigntotal")]
    return latest_per_key(headers, ["id"], order)


def current_positions(balances: DataFrame) -> DataFrame:
    """Current row per stock position (the five key columns, NULLs equal)."""
    order = [parse_date("lastmodifieddate"), F.col("execution_date"), F.col("quantityonhand")]
    return latest_per_key(balances, list(POSITION_KEY), order)


def item_names(items: DataFrame) -> DataFrame:
    """(id, displayname) of each item's current row."""
    return current_items(items).select("id", "displayname")


def active_items_of(items: DataFrame) -> DataFrame:
    """Current item rows whose ``isinactive`` is exactly ``F``."""
    return current_items(items).where(where_flags(isinactive="F"))


def active_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_items_of(read_table(spark, source_dir, "erp_item"))


# ---------------------------------------------------------------- ledger

def enriched_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct line rows joined to their transaction's current header on the exact id text."""
    head = current_headers(headers).select(F.col("id").alias("_tid"), *HEADER_COLUMNS)
    distinct_lines = lines.distinct()
    joined = distinct_lines.join(head, distinct_lines["transaction"] == head["_tid"])
    return joined.drop("_tid")


def transaction_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_table(spark, source_dir, "erp_transaction_line")
    headers = read_table(spark, source_dir, "erp_transaction")
    return enriched_lines(lines, headers).select(*LINE_COLUMNS, *HEADER_COLUMNS)


def inventory_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inventory-affecting lines of posted, non-voided transactions, with the quantity as a number."""
    rows = enriched_lines(lines, headers).where(where_flags(isinventoryaffecting="T", posting="T", voided="F"))
    return rows.withColumn("qty", to_double("quantity"))


def _ledger_inputs(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "erp_transaction_line"), read_table(spark, source_dir, "erp_transaction"),
            read_table(spark, source_dir, "erp_item"))


def stock_from_ledger(lines: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Stock per item and location from the ledger; zero and unreadable totals dropped."""
    grouped = (inventory_lines(lines, headers).groupBy("item", "location").agg(
        money_sum("qty").alias("cumulative_quantity"), F.count(F.lit(1)).alias("transaction_count"),
        F.max(parse_date("trandate")).alias("last_transaction_date"))
        .where(F.coalesce(F.col("cumulative_quantity") != 0, F.lit(False))))
    named = with_lookup(grouped, "item", item_names(items), "id", "displayname", "item_name")
    return named.select(F.col("item").alias("item_id"), "item_name",
                        F.coalesce(F.col("location"), F.lit("0")).alias("location_id"),
                        "cumulative_quantity", "transaction_count", "last_transaction_date")


def inventory_from_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_from_ledger(*_ledger_inputs(spark, source_dir))


def impact_by_item(lines: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Net quantity moved per item (NULL item its own group); zero sums stay."""
    grouped = inventory_lines(lines, headers).groupBy("item").agg(
        money_sum("qty").alias("quantity_impact"), F.count(F.lit(1)).alias("transaction_count"))
    named = with_lookup(grouped, "item", item_names(items), "id", "displayname", "item_name")
    return named.select(F.col("item").alias("item_id"), "item_name", "quantity_impact", "transaction_count")


def inventory_impact_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return impact_by_item(*_ledger_inputs(spark, source_dir))


def top_items_by_inventory_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten items with the largest absolute net movement (a top-k report)."""
    impact = (inventory_impact_by_item(spark, source_dir)
              .where(F.col("item_id").isNotNull() & F.col("quantity_impact").isNotNull()))
    ranked = top_k(impact, [F.abs("quantity_impact").desc(), F.col("item_id").asc()], 10)
    return ranked.select(F.col("rank").cast("int"), "item_id", "item_name", "quantity_impact", "transaction_count")


# ---------------------------------------------------------------- balances

BALANCE_QUANTITIES = ("quantityonhand", "quantitycommitted", "quantityavailable", "quantityonorder")


def nonzero_balances(balances: DataFrame, items: DataFrame) -> DataFrame:
    """Current stock positions with a non-zero on-hand, committed or available quantity."""
    pos = current_positions(balances)
    typed = pos.select("item", "location", *[to_double(q).alias(q) for q in BALANCE_QUANTITIES], "lastmodifieddate")
    kept = typed.where(any_nonzero("quantityonhand", "quantitycommitted", "quantityavailable"))
    named = with_lookup(kept, "item", item_names(items), "id", "displayname", "item_name")
    return named.select(F.col("item").alias("item_id"), "item_name", F.col("location").alias("location_id"),
                        *BALANCE_QUANTITIES, "lastmodifieddate")


def inventory_balance_nonzero(spark: SparkSession, source_dir: str) -> DataFrame:
    return nonzero_balances(read_table(spark, source_dir, "erp_inventory_balance"),
                            read_table(spark, source_dir, "erp_item"))


FALLBACK_COLUMNS = ("source", "item_id", "item_name", "location_id", *BALANCE_QUANTITIES, "lastmodifieddate",
                    "cumulative_quantity", "transaction_count", "last_transaction_date")
FALLBACK_TYPES = {"quantityonhand": "double", "quantitycommitted": "double", "quantityavailable": "double",
                  "quantityonorder": "double", "lastmodifieddate": "string", "cumulative_quantity": "double",
                  "transaction_count": "bigint", "last_transaction_date": "date"}


def _fallback_shape(df: DataFrame, source: str) -> DataFrame:
    present = set(df.columns)
    cols = [F.lit(source).alias("source")]
    for c in FALLBACK_COLUMNS[1:]:
        cols.append(F.col(c) if c in present else F.lit(None).cast(FALLBACK_TYPES[c]).alias(c))
    return df.select(*cols)


def inventory_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance-table report when the balance table has rows, else the ledger report."""
    balances = read_table(spark, source_dir, "erp_inventory_balance")
    items = read_table(spark, source_dir, "erp_item")
    if not balances.isEmpty():
        return _fallback_shape(nonzero_balances(balances, items), "balance")
    lines, headers, _ = _ledger_inputs(spark, source_dir)
    return _fallback_shape(stock_from_ledger(lines, headers, items), "ledger")


def reconcile(balances: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Balance on-hand against ledger stock per item and location text (full outer match)."""
    bal = (current_positions(balances).groupBy(F.col("item").alias("b_item"), F.col("location").alias("b_loc"))
           .agg(money_sum(to_double("quantityonhand")).alias("balance_on_hand")))
    led = (inventory_lines(lines, headers)
           .groupBy(F.col("item").alias("l_item"), F.coalesce(F.col("location"), F.lit("0")).alias("l_loc"))
           .agg(money_sum("qty").alias("ledger_quantity")))
    cond = bal["b_item"].eqNullSafe(led["l_item"]) & bal["b_loc"].eqNullSafe(led["l_loc"])
    both = bal.join(led, cond, "full_outer")
    diff = F.coalesce(F.col("balance_on_hand"), F.lit(0.0)) - F.coalesce(F.col("ledger_quantity"), F.lit(0.0))
    kept = both.where(F.coalesce(F.col("balance_on_hand") != 0, F.lit(False))
                      | F.coalesce(F.col("ledger_quantity") != 0, F.lit(False)))
    return kept.select(F.coalesce("b_item", "l_item").alias("item_id"), F.coalesce("b_loc", "l_loc").alias("location_id"),
                       "balance_on_hand", "ledger_quantity", diff.alias("difference"))


def inventory_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile(read_table(spark, source_dir, "erp_inventory_balance"),
                     read_table(spark, source_dir, "erp_transaction_line"),
                     read_table(spark, source_dir, "erp_transaction"))


# ---------------------------------------------------------------- bills of materials

def in_force_revisions(revisions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Revisions whose start is on or before ``as_of`` and whose end is open or on or after it."""
    day = F.lit(as_of).cast("date")
    end_text = F.col("effectiveenddate")
    end = parse_date(end_text)
    open_end = end_text.isNull()
    return revisions.where((parse_date("effectivestartdate") <= day) & (open_end | (end >= day)))


def bom_components_in_force(revisions: DataFrame, components: DataFrame, assemblies: DataFrame,
                            as_of: str = AS_OF) -> DataFrame:
    """Each component row of an in-force revision, once per assembly its BOM builds."""
    rev = in_force_revisions(revisions, as_of).select(
        F.col("id").alias("_rev"), F.col("billofmaterials").alias("_bom"), F.col("name").alias("revision_name"),
        "effectivestartdate", "effectiveenddate")
    comp = components.select(F.col("id").alias("component_id"), "bomrevision", F.col("item").alias("component_item_id"),
                             "bomquantity", "unit")
    asm = assemblies.select(F.col("billofmaterials").alias("_abom"), F.col("assembly").alias("assembly_id"))
    joined = comp.join(rev, comp["bomrevision"] == rev["_rev"]).join(asm, F.col("_bom") == asm["_abom"])
    return joined.drop("_rev", "_abom")


def effective_bom(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Components of the revisions in force on ``as_of``, with assembly, BOM and revision names."""
    boms = read_table(spark, source_dir, "erp_bom").select(F.col("id").alias("_bid"), F.col("name").alias("bom_name"))
    rows = bom_components_in_force(read_table(spark, source_dir, "erp_bom_revision"),
                                   read_table(spark, source_dir, "erp_bom_component"),
                                   read_table(spark, source_dir, "erp_bom_assembly"), as_of)
    rows = rows.join(boms, rows["_bom"] == boms["_bid"])
    names = item_names(read_table(spark, source_dir, "erp_item"))
    rows = with_lookup(rows, "component_item_id", names, "id", "displayname", "component_item")
    rows = with_lookup(rows, "assembly_id", names, "id", "displayname", "parent_assembly")
    return rows.select("component_id", F.col("revision_name").alias("bom_revision"), "component_item",
                       F.col("bomquantity").alias("quantity"), "unit", "assembly_id", "parent_assembly", "bom_name",
                       "revision_name", "effectivestartdate", "effectiveenddate")


def bom_where_used(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per component item and assembly: BOMs linking them in force on ``as_of`` and total quantity."""
    rows = bom_components_in_force(read_table(spark, source_dir, "erp_bom_revision"),
                                   read_table(spark, source_dir, "erp_bom_component"),
                                   read_table(spark, source_dir, "erp_bom_assembly"), as_of)
    return rows.groupBy("component_item_id", "assembly_id").agg(
        F.countDistinct("_bom").alias("bom_count"), money_sum(to_double("bomquantity")).alias("total_quantity"))


def bom_explosion(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Everything each assembly needs on ``as_of``, through all levels of its bills of materials.

    One row per assembly and item: min_level (fewest levels down to it), total_quantity (what
    one assembly takes over all ways to the item; NULL where a quantity cannot be read or
    assemblies contain each other) and is_leaf (whether the item is bought rather than built).
    """
    rows = bom_components_in_force(read_table(spark, source_dir, "erp_bom_revision"),
                                   read_table(spark, source_dir, "erp_bom_component"),
                                   read_table(spark, source_dir, "erp_bom_assembly"), as_of)
    return path_totals(rows.select(F.col("assembly_id").alias("parent"), F.col("component_item_id").alias("item"),
                                   to_double("bomquantity").alias("quantity"))).withColumnRenamed("parent", "assembly_id").withColumnRenamed("item", "item_id")
