"""Identity resolution and fuzzy matching for duplicates that exact key matching misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    when,
)

from scourline.functions.text import empty_to_null, repair_encoding, strip
from scourline.operators.dedupe import deduplicate_by_key
from scourline.operators.identities import MatchRule, match_similar, resolve_identities
from scourline.plans import job
from scourline.sources.scratch import Scratch, stage
from scourline.sources.tables import read_table
from scourline.sources.warehouse import REPORTS, Table, Warehouse

_SHORT_NAME_LENGTH = 2


@job
def resolve_user_identities(spark: SparkSession, source: str) -> DataFrame:
    """Cluster user rows that are transitively linked by a shared user ID or email address."""
    normalized_email = when(col("email").contains("@"), lower(strip(col("email"))))
    identities_df = resolve_identities(
        read_table(spark, source, "raw_users"), "row_id", "user_id", normalized_email
    )
    return identities_df.withColumnRenamed("identity_accounts", "identity_user_ids")


def contact_match_rules() -> dict[str, MatchRule]:
    """Return the rules for matching two cleaned contacts as the same person.

    No single field is sufficient: families share an address, teams an email, and unrelated people a name.
    Each rule therefore requires an exact match on some fields and a typo-tolerant match on one more.
    Digits in an email must match exactly, since they often distinguish people with the same name.
    Very short names must also match exactly.
    """
    first_name, last_name, email, company, address = map(
        col, ["first_name", "last_name", "email", "company", "address"]
    )

    def get_initial(name: Column) -> Column:
        return coalesce(name.substr(1, 1), lit(""))

    def build_fuzzy_name_rule(name: Column, *blocking_keys: Column) -> MatchRule:
        return MatchRule(
            [
                *blocking_keys,
                when(length(name) <= _SHORT_NAME_LENGTH, name).otherwise(""),
            ],
            similar=name,
        )

    def build_fuzzy_email_rule(*blocking_keys: Column) -> MatchRule:
        return MatchRule(
            [*blocking_keys, regexp_replace(email, "[^0-9]+", "")], similar=email
        )

    return {
        "address_and_email": build_fuzzy_email_rule(address),
        "address_and_last_name": build_fuzzy_name_rule(last_name, address, first_name),
        "address_and_first_name": build_fuzzy_name_rule(first_name, address, last_name),
        "workplace_and_last_name": build_fuzzy_name_rule(
            last_name, address, company, get_initial(first_name)
        ),
        "workplace_and_first_name": build_fuzzy_name_rule(
            first_name, address, company, get_initial(last_name)
        ),
        "email_and_last_name": build_fuzzy_name_rule(
            last_name, email, get_initial(first_name)
        ),
        "email_and_first_name": build_fuzzy_name_rule(first_name, email),
        "name_and_email": build_fuzzy_email_rule(first_name, last_name, company),
    }


@job
def match_similar_contacts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Find near-duplicate contacts re-entered with typos under a new ID, and write them to a report for review.

    Returns one row per matched ``contact_id``, with its cluster, the rules that matched, and its earliest name
    and email. Matching ignores case, extra whitespace and control characters; see :func:`contact_match_rules`.
    """
    contacts_df = read_table(spark, source, "raw_contacts").filter(
        isnotnull("contact_id")
    )
    normalized_df = contacts_df.select(
        "contact_id",
        *(
            _normalize_for_matching(col(name)).alias(name)
            for name in ["first_name", "last_name", "company", "address"]
        ),
        _normalize_for_matching(when(col("email").contains("@"), col("email"))).alias(
            "email"
        ),
    )
    display_columns = ["first_name", "last_name", "email"]
    earliest_df = deduplicate_by_key(
        contacts_df, ["contact_id"], ["created_at", *display_columns]
    ).select("contact_id", *display_columns)
    with Scratch(spark):
        matches_df = match_similar(
            stage(normalized_df), "contact_id", contact_match_rules()
        ).join(earliest_df, "contact_id")
        return Warehouse(spark, destination).store(
            Table(REPORTS, "similar_contacts", matches_df)
        )


def _normalize_for_matching(text: Column) -> Column:
    return empty_to_null(
        regexp_replace(lower(strip(repair_encoding(text))), "  +", " ")
    )
