"""Enforce database-style constraints on file-based tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when

from scourline.functions.columns import first_matching_name
from scourline.operators.frames import union_with_source_tag, union_all
from scourline.operators.joins import flag_parent_exists
from scourline.operators.uniqueness import (
    ACCEPTED,
    accept_first_per_key,
    insert_in_order,
)
from scourline.operators.validation import (
    Constraints,
    ForeignKey,
    any_exceeds_length,
    any_null,
    check_constraints,
)
from scourline.plans import current_run_time, job
from scourline.plans.cleaning import articles, inventory, transactions
from scourline.plans.cleaning.cleaners import Cleaner, choose_cleaners
from scourline.plans.cleaning.orders import (
    CUSTOMERS,
    LINE_ITEMS,
    ORDERS,
    PRODUCTS,
    order_tables,
)
from scourline.plans.cleaning.sales import SALE_COLUMNS, sales_rules
from scourline.session import run_concurrently
from scourline.sources.scratch import Scratch, computed_once, stage
from scourline.sources.tables import read_table, read_table_with_source_row
from scourline.sources.warehouse import CLEAN, REJECTED, Table, Warehouse

# Nullable columns of the cleaned extracts, and maximum string lengths (in code points) for extracts and junction tables.
_NULLABLE_COLUMNS = {"company", "country", "supplier", "warehouse_location"}
_MAX_LENGTHS = {
    **dict.fromkeys(["warehouse_location", "tag"], 50),
    **dict.fromkeys(["first_name", "last_name", "country", "sku", "category"], 100),
    **dict.fromkeys(["company", "product_name", "supplier", "name"], 200),
    "email": 255,
}


@job
def enforce_sales_constraints(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the sales that satisfy the clean table's constraints, and quarantine the rest with all ``violations``.

    The constraints are stricter than the business rules: they also reject zero quantities, negative discounts,
    nulls in required columns, overlong names and all rows with a duplicated sale ID.
    """
    run_time = run_time or current_run_time()
    business_rules = sales_rules(run_time)
    constraints = Constraints(
        checks={
            "not_null": any_null(
                "sale_id", "product_name", "unit_price", "quantity", "sale_date"
            ),
            "name_length": any_exceeds_length(product_name=200),
            "price_check": business_rules["negative_price"],
            "quantity_check": col("quantity") <= 0,
            "discount_check": ~col("discount_percent").between(0, 100),
            "date_check": business_rules["future_date"],
            "age_check": business_rules["invalid_age"],
            "rating_check": business_rules["invalid_rating"],
        },
        unique={"primary_key": "sale_id"},
    )
    checked_df = check_constraints(
        read_table(spark, source, "raw_sales").select(*SALE_COLUMNS), constraints
    )
    written_df = _write_accepted_and_rejected(
        Warehouse(spark, destination),
        "sales",
        checked_df,
        verdict="violations",
        passed="",
    )
    return written_df.withColumn("accepted", col("violations") == "")


@job
def enforce_user_constraints(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the users that satisfy primary key and unique email constraints when inserted in load order.

    Rejected rows are quarantined. Returns every row's ``outcome``.
    """
    users_df = read_table(spark, source, "raw_users")
    rejection_reason = first_matching_name(
        {
            "not_null": any_null("user_id", "username", "email", "created_at"),
            "too_long": any_exceeds_length(username=100, email=255, phone=50),
        }
    )
    insert_results_df = insert_in_order(
        users_df.filter(rejection_reason.isNull()), "row_id", ["user_id", "email"]
    )
    checked_df = insert_results_df.unionByName(
        users_df.filter(rejection_reason.isNotNull()).withColumn(
            "outcome", rejection_reason
        )
    )
    return _write_accepted_and_rejected(
        Warehouse(spark, destination), "users", checked_df
    ).select("row_id", "user_id", "email", "outcome")


@job
def enforce_order_constraints(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the normalized order tables with NOT NULL and foreign key constraints enforced, parent tables first.

    Rejections cascade from parent rows to their children. Returns every row's keys and ``outcome``.
    """
    warehouse = Warehouse(spark, destination)
    tables = order_tables(read_table_with_source_row(spark, source, "wide_orders"))
    results: dict[str, DataFrame] = {}

    def validate_and_write(
        name: str, required_columns: list[str], **foreign_keys: ForeignKey
    ) -> DataFrame:
        constraints = Constraints(
            checks={"not_null": any_null(*required_columns)}, references=foreign_keys
        )
        checked_df = check_constraints(tables[name], constraints, into="outcome")
        first_violation = when(col("outcome") == "", ACCEPTED).otherwise(
            substring_index("outcome", ",", 1)
        )
        return _write_accepted_and_rejected(
            warehouse,
            name.removesuffix("_normalized"),
            checked_df.withColumn("outcome", first_violation),
        )

    def build_foreign_key(parent_table: str, key: str) -> ForeignKey:
        return ForeignKey(key, results[parent_table].filter(col("outcome") == ACCEPTED))

    root_required_columns = {
        CUSTOMERS: ["first_name", "last_name", "email"],
        PRODUCTS: ["name"],
    }
    results.update(
        zip(
            root_required_columns,
            run_concurrently(
                spark,
                lambda name: validate_and_write(name, root_required_columns[name]),
                root_required_columns,
            ),
        )
    )
    results[ORDERS] = validate_and_write(
        ORDERS,
        ["customer_id", "order_date"],
        missing_customer=build_foreign_key(CUSTOMERS, "customer_id"),
    )
    results[LINE_ITEMS] = validate_and_write(
        LINE_ITEMS,
        ["order_id", "product_id", "quantity"],
        missing_order=build_foreign_key(ORDERS, "order_id"),
        missing_product=build_foreign_key(PRODUCTS, "product_id"),
    )
    return union_with_source_tag(results, "target_table").select(
        "target_table", "customer_id", "product_id", "order_id", "outcome"
    )


@job
def enforce_article_constraints(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the articles and their junction tables with NOT NULL, length and key constraints enforced.

    Articles are deduplicated by ID, keeping the first row ordered by title and author. A junction row must
    reference an accepted article, but its related article need not exist. Returns every row with its ``outcome``.
    """
    warehouse = Warehouse(spark, destination)
    parent, *junctions = articles.article_tables(
        read_table(spark, source, "raw_articles")
    )
    rejection_rules = {
        "not_null": any_null(*parent.rows.columns),
        "too_long": any_exceeds_length(title=300, author=200),
    }
    checked_df = accept_first_per_key(
        parent.rows, ["article_id"], rejection_rules, ["title", "author"]
    )
    results = {
        parent.name: _write_accepted_and_rejected(warehouse, parent.name, checked_df)
    }
    accepted_df = results[parent.name].filter(col("outcome") == ACCEPTED)

    def validate_and_write(junction: Table) -> DataFrame:
        key_columns = junction.rows.columns
        rejection_rules = {
            "not_null": any_null("article_id"),
            "too_long": any_exceeds_length(
                **{
                    name: limit
                    for name, limit in _MAX_LENGTHS.items()
                    if name in key_columns
                }
            ),
            "missing_article": ~col("_known"),
        }
        flagged_df = flag_parent_exists(
            junction.rows, "article_id", accepted_df, "article_id", "_known"
        )
        return _write_accepted_and_rejected(
            warehouse,
            junction.name,
            accept_first_per_key(
                flagged_df, key_columns, rejection_rules, key_columns
            ).drop("_known"),
        )

    results.update(
        zip(articles.JUNCTIONS, run_concurrently(spark, validate_and_write, junctions))
    )
    columns = [*parent.rows.columns, *articles.JUNCTIONS.values()]
    return union_with_source_tag(results, "target_table").select(
        "target_table", *columns, "outcome"
    )


@job
def enforce_extract_constraints(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the cleaned transactions, contacts, inventory and subscribers with their table constraints enforced.

    Rows are deduplicated by primary key, keeping the first row ordered by the remaining columns. Returns every
    row with its ``outcome``.
    """
    run_time = run_time or current_run_time()
    warehouse = Warehouse(spark, destination)

    def validate_and_write(cleaner: Cleaner) -> tuple[str, DataFrame]:
        table = cleaner.tables(
            read_table_with_source_row(spark, source, cleaner.source_table), run_time
        )[0]
        primary_key, *non_key_columns = columns = table.rows.columns
        rejection_rules = {
            "not_null": any_null(
                *(name for name in columns if name not in _NULLABLE_COLUMNS)
            ),
            "too_long": any_exceeds_length(
                **{
                    name: limit
                    for name, limit in _MAX_LENGTHS.items()
                    if name in columns
                }
            ),
        }
        with Scratch(spark):
            checked_df = accept_first_per_key(
                stage(table.rows), [primary_key], rejection_rules, non_key_columns
            )
            return table.name, _write_accepted_and_rejected(
                warehouse, cleaner.source_table.removeprefix("raw_"), checked_df
            )

    cleaners = choose_cleaners(
        [
            "type_transactions",
            "normalize_contacts",
            "trim_inventory",
            "validate_subscribers",
        ]
    )
    results_df = union_with_source_tag(
        dict(run_concurrently(spark, validate_and_write, cleaners)), "target_table"
    )
    person_columns = [
        "contact_id",
        "subscriber_id",
        "first_name",
        "last_name",
        "name",
        "email",
        "company",
        "country",
    ]
    return results_df.select(
        "target_table",
        *transactions.FIELDS,
        *person_columns,
        "subscribed_at",
        *inventory.TRIMMING,
        "outcome",
    )


def _write_accepted_and_rejected(
    warehouse: Warehouse,
    name: str,
    checked_df: DataFrame,
    verdict: str = "outcome",
    passed: str = ACCEPTED,
) -> DataFrame:
    """Write ``<name>_accepted`` and ``<name>_refused``, then read back their union with the ``verdict`` column."""
    is_accepted = col(verdict) == passed
    with computed_once(checked_df):
        accepted_df, rejected_df = warehouse.store_all(
            Table(
                CLEAN, f"{name}_accepted", checked_df.filter(is_accepted).drop(verdict)
            ),
            Table(REJECTED, f"{name}_refused", checked_df.filter(~is_accepted)),
        ).values()
    return union_all([accepted_df.withColumn(verdict, lit(passed)), rejected_df])
