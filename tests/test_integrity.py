import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from scourline.operators.changes import apply_change_log, diff_tables
from scourline.operators.identities import MatchRule, match_similar
from scourline.plans.integrity import constraints, identities, keys
from scourline.sources.snapshots import SnapshotTable
from tests.brute_force import find_connected_components
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    records,
    source_rows,
    write_source_tables,
)


def test_primary_keys_are_sequential_in_sort_order(spark, source, at_any_size):
    contacts = [tuple(row.values()) for row in source_rows(source, "raw_contacts")]
    contacts.sort(key=lambda row: [(value is None, value) for value in row])
    keyed_df = keys.add_primary_keys(spark, source)
    assert_rows_equal(
        keyed_df.drop("content_key"),
        [(row_number, *row) for row_number, row in enumerate(contacts, 1)],
    )
    key_row_pairs = {
        (row["content_key"], tuple(row.values())[2:]) for row in records(keyed_df)
    }
    assert (
        len(key_row_pairs)
        == len({key for key, _ in key_row_pairs})
        == len(set(contacts))
    )


def test_content_keys_differ_for_distinct_rows_and_ignore_other_rows(spark, tmp_path):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "a", "null"),
        (1, "A", None),
    ]
    rows += [(*[None] * 8, datetime(2025, 1, 1, microsecond=n)) for n in (1, 2)]

    def compute_content_keys(dir_name, contacts):
        source = write_source_tables(tmp_path / dir_name, raw_contacts=contacts)
        return {
            row["content_key"] for row in records(keys.add_primary_keys(spark, source))
        }

    all_keys = compute_content_keys("all", rows)
    assert len(all_keys) == len(rows)
    assert compute_content_keys("some", rows[2:]) < all_keys


def test_user_constraints_match_sequential_inserts(
    spark, source, destination, at_any_size
):
    accepted_ids = set()
    accepted_emails = set()
    expected = []
    for user in sorted(source_rows(source, "raw_users"), key=lambda row: row["row_id"]):
        if None in (
            user["user_id"],
            user["username"],
            user["email"],
            user["created_at"],
        ):
            outcome = "not_null"
        elif (
            len(user["username"]) > 100
            or len(user["email"]) > 255
            or len(user["phone"] or "") > 50
        ):
            outcome = "too_long"
        elif user["user_id"] in accepted_ids:
            outcome = "duplicate_user_id"
        elif user["email"] in accepted_emails:
            outcome = "duplicate_email"
        else:
            outcome = "accepted"
            accepted_ids.add(user["user_id"])
            accepted_emails.add(user["email"])
        expected.append(user | {"outcome": outcome})
    assert_rows_equal(
        constraints.enforce_user_constraints(spark, source, destination), expected
    )
    accepted_df = spark.read.parquet(f"{destination}/clean/users_accepted")
    assert_rows_equal(
        accepted_df, [user for user in expected if user["outcome"] == "accepted"]
    )


def test_identity_resolution_matches_brute_force(spark, source, at_any_size):
    users = {row["row_id"]: row for row in source_rows(source, "raw_users")}
    groups = defaultdict(list)
    for row_id, user in users.items():
        groups["row", row_id].append(row_id)
        if user["user_id"] is not None:
            groups["user", user["user_id"]].append(row_id)
        if "@" in (user["email"] or ""):
            groups["email", user["email"].strip().lower()].append(row_id)
    expected = [
        (
            row_id,
            min(members),
            len(members),
            len({users[member]["user_id"] for member in members} - {None}),
        )
        for row_id, members in find_connected_components(groups.values()).items()
    ]
    assert_rows_equal(identities.resolve_user_identities(spark, source), expected)


def test_fuzzy_matching_agrees_with_pairwise_comparison(spark, at_any_size):
    rng = random.Random(1)

    def generate_word():
        return "".join(rng.choices("abcdé", k=rng.randint(3, 6)))

    rows = [
        (
            n % 140,
            rng.choice(["hot"] * 3 + [None, *"uvwxyz"]),
            rng.choice([generate_word()] * 9 + [None]),
        )
        for n in range(150)
    ]

    def get_deletion_variants(text):
        return {text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1)}

    matching_pairs = [
        (a[0], b[0])
        for a, b in combinations([row for row in rows if None not in row], 2)
        if a[0] != b[0]
        and a[1] == b[1]
        and get_deletion_variants(a[2]) & get_deletion_variants(b[2])
    ]
    people_df = create_dataframe(
        spark, "id bigint, town string, name string", [*rows, (None, "hot", "abc")]
    )
    assert_rows_equal(
        match_similar(people_df, "id", {"name": MatchRule([col("town")], col("name"))}),
        [
            (node, min(members), len(members), "name")
            for node, members in find_connected_components(matching_pairs).items()
        ],
    )


def test_fuzzy_matching_has_high_recall_and_precision_on_injected_typos(
    spark, larger_source, tmp_path
):
    rng = random.Random(2)

    def inject_typo(text):
        pos = rng.randrange(1, len(text) - 1)
        edits = [
            text[pos] * 2 + text[pos + 1],
            text[pos + 1],
            text[pos + 1] + text[pos],
            "x" + text[pos + 1],
        ]
        return text[:pos] + rng.choice(edits) + text[pos + 2 :]

    fields = ["first_name", "last_name", "email"]
    contacts = [
        row
        for row in source_rows(larger_source, "raw_contacts")
        if row["contact_id"]
        and all(len(row[column] or "") > 4 for column in [*fields, "address"])
    ]
    for column in ("contact_id", "address", "email", "last_name"):
        contacts = list({str(row[column]).lower(): row for row in contacts}.values())
    # Synthetic duplicates of sample contacts, with typos in one or two fields.
    duplicates = [
        row
        | {"contact_id": -row["contact_id"]}
        | {column: inject_typo(row[column]) for column in rng.sample(fields, 1 + n % 2)}
        for n, row in enumerate(contacts[::3])
    ]
    matches = records(
        identities.match_similar_contacts(
            spark, write_source_tables(tmp_path, raw_contacts=contacts + duplicates)
        )
    )
    true_positives = [
        row for row in matches if row["cluster_id"] == -abs(row["contact_id"])
    ]
    assert len(true_positives) >= 0.95 * 2 * len(duplicates)
    assert len(true_positives) >= 0.97 * len(matches)


def test_shared_names_are_not_merged_and_short_names_require_exact_match(
    spark, tmp_path
):
    # Synthetic contacts.
    first_names = ["John", "Jane", "Jim", "Joan", "Jon"]
    same_surname_rows = [
        (
            n,
            first_names[n % 5],
            "Smith",
            f"jsmith{n}@a.test",
            f"Firm {n % 7}",
            None,
            f"{n} Elm St",
        )
        for n in range(300)
    ]
    short_name_rows = [
        (401, "Li", "Wei"),
        (402, "LI", "Wai Ko"),
        (403, "Al", "Wei"),
        (404, "伟", "王"),
        (405, "伟", None),
    ]
    source = write_source_tables(
        tmp_path,
        raw_contacts=same_surname_rows
        + [(*row, "desk@b.test") for row in short_name_rows],
    )
    matches_df = identities.match_similar_contacts(spark, source).select(
        "contact_id", "cluster_id"
    )
    assert_rows_equal(matches_df, [(401, 401), (402, 401), (404, 404), (405, 404)])


def test_failed_commit_preserves_previous_snapshot(spark, destination):
    table = SnapshotTable(spark, destination, "id bigint")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) AS id")
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.commit(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,)])


def test_apply_change_log_restores_typed_columns(spark):
    schema = "id int, amount double, seen timestamp_ntz"
    old_df = create_dataframe(
        spark, schema, [(1, 1.5, None), (2, None, None), (3, 0.1, datetime(2025, 1, 1))]
    )
    new_rows = [
        (1, None, datetime(2025, 1, 1, microsecond=1)),
        (3, 0.1, datetime(2025, 1, 1)),
        (4, None, None),
    ]
    assert_rows_equal(
        apply_change_log(
            old_df,
            diff_tables(old_df, create_dataframe(spark, schema, new_rows), "id"),
            "id",
        ),
        new_rows,
    )
