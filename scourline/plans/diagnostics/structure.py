"""Schema discovery jobs for checking the types, entities and foreign keys that the cleaning jobs assume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scourline.functions.numbers import parse_integer
from scourline.operators import discovery
from scourline.operators.frames import union_with_source_tag
from scourline.plans import job
from scourline.sources.tables import read_table

# Entity keys identify an entity in their own table; foreign keys reference an entity in another table.
ENTITY_KEYS = (
    "raw_users.user_id",
    "raw_contacts.contact_id",
    "raw_subscribers.subscriber_id",
    "raw_articles.article_id",
    "wide_orders.customer_id",
    "wide_orders.product_id",
    "wide_orders.order_id",
)
FOREIGN_KEY_COLUMNS = (
    "raw_transactions.account_id",
    "raw_sales.customer_id",
    "raw_sales.product_id",
    "audit_log.user_id",
)
KEY_COLUMNS = ENTITY_KEYS + FOREIGN_KEY_COLUMNS
# Column names that refer to the same key across sources.
KEY_ALIASES = {"account_id": "user_id", "customer_id": "contact_id"}


@job
def infer_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer a data type for each string column of the transactions and schedules, based on which values parse."""
    inferred_types = {}
    for table in ("raw_transactions", "raw_schedules"):
        df = read_table(spark, source, table)
        inferred_types[table] = discovery.infer_column_types(
            df, [name for name, dtype in df.dtypes if dtype == "string"]
        )
    return union_with_source_tag(inferred_types, "table_name")


@job
def discover_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Measure functional dependencies between keys and columns of the wide orders table to guide normalization."""
    wide_orders = read_table(spark, source, "wide_orders").drop("id")
    dependencies = discovery.profile_functional_dependencies(
        wide_orders, ["customer_id", "order_id", "product_id"], wide_orders.columns
    )
    return dependencies.withColumn(
        "strength", col("consistent_keys") / col("repeated_keys")
    )


@job
def discover_foreign_keys(
    spark: SparkSession, source: str, synonyms: Mapping[str, str] = KEY_ALIASES
) -> DataFrame:
    """Rank the candidate parent keys for each foreign key column, since the sources declare no relationships.

    Dense ID ranges all overlap, so ``score`` multiplies the fraction of child values found in the parent by the
    fraction of parent values found in the child. It doubles when the column names match, which is the only way to
    distinguish two parents with the same IDs. ``synonyms`` maps additional column names to treat as matching.
    """
    key_dfs = {}
    for qualified_name in KEY_COLUMNS:
        table, column = qualified_name.split(".")
        df = read_table(spark, source, table).select(column)
        key_dfs[qualified_name] = (
            df.select(parse_integer(col(column)))
            if df.dtypes == [(column, "string")]
            else df
        )
    is_candidate = col("child").isin(*FOREIGN_KEY_COLUMNS) & col("parent").isin(
        *ENTITY_KEYS
    )
    return discovery.rank_parent_keys(
        discovery.profile_inclusion_dependencies(key_dfs).filter(is_candidate), synonyms
    )
