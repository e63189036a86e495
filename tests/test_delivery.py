import hashlib
import hmac
import random
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from scourline.functions.privacy import decrypt
from scourline.plans.delivery import privacy, queue, sql, zones
from scourline.sources import paths
from scourline.sources.fallback import write_with_fallback
from scourline.sources.files import (
    MALFORMED_COLUMN,
    read_files,
    read_files_permissive,
    write_files,
)
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    records,
    source_rows,
    write_source_tables,
)

DAY_ONE = datetime(2025, 6, 1, 23, 59, 59, 999999)
DAY_TWO = datetime(2025, 6, 2)


def test_zones_are_queryable_and_setup_and_teardown_are_idempotent(
    spark, source, destination
):
    assert zones.tear_down_zones(spark, destination, prefix="shop").isEmpty()
    listing = records(zones.set_up_zones(spark, source, destination, prefix="shop"))
    assert_rows_equal(
        zones.set_up_zones(spark, source, destination, prefix="shop"), listing
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM shop_raw.raw_sales"), source_rows(source, "raw_sales")
    )
    for _ in range(2):
        assert_rows_equal(
            zones.tear_down_zones(spark, destination, prefix="shop"),
            [row for row in listing if row["zone"] != "raw"],
        )
    assert not spark.catalog.tableExists("shop_raw.raw_sales")
    assert paths.is_committed(spark, f"{destination}/raw/raw_sales")


def test_zones_persist_across_session_catalogs(spark, source, destination):
    # Each prefix has its own databases, so changing the prefix simulates a new session's catalog.
    zones.set_up_zones(spark, source, destination, prefix="monday")
    assert zones.list_zones(spark, destination, prefix="tuesday").count() == 12
    assert zones.tear_down_zones(spark, destination, prefix="wednesday").count() == 2
    for prefix in ("monday", "thursday"):
        assert_rows_equal(
            zones.list_zones(spark, destination, prefix).select("zone"),
            [("clean",), ("rejected",)],
        )
    with pytest.raises(ValueError, match="inside the zone"):
        zones.set_up_zones(spark, f"{destination}/raw", destination)


def test_zone_with_managed_tables_is_not_dropped(spark, destination):
    spark.sql("CREATE DATABASE theirs_raw")
    spark.range(2).write.saveAsTable("theirs_raw.numbers")
    with pytest.raises(ValueError, match="would delete"):
        zones.tear_down_zones(spark, destination, prefix="theirs")
    assert spark.table("theirs_raw.numbers").count() == 2


def test_zone_prefix_must_be_valid_identifier(spark, destination):
    with pytest.raises(ValueError, match="database name"):
        zones.tear_down_zones(spark, destination, prefix="a; b")


def test_archive_contains_deduplicated_messages(spark, source, destination):
    queue.archive_messages(spark, source, destination)
    schema = spark.read.parquet(f"{source}/queue_messages.parquet").schema
    archived_df = read_files(
        spark, f"{destination}/exports/message_archive/*/*/*.json.gz", "json", schema
    )
    assert_rows_equal(
        archived_df,
        {
            row["message_id"]: row for row in source_rows(source, "queue_messages")
        }.values(),
    )


def test_archive_rerun_overwrites_entire_day(spark, tmp_path, destination):
    initial_rows = [
        (1, "a", None, DAY_ONE),
        (2, "a", None, DAY_TWO),
        (3, "b", None, DAY_TWO),
    ]
    queue.archive_messages(
        spark,
        write_source_tables(tmp_path / "first", queue_messages=initial_rows),
        destination,
    )
    second_source = write_source_tables(
        tmp_path / "second",
        queue_messages=[(4, "a", None, DAY_ONE), (5, "a", None, DAY_TWO)],
    )
    manifest_df = queue.archive_messages(
        spark, second_source, destination, days=[DAY_TWO.date()]
    )
    assert_rows_equal(
        manifest_df,
        [("a", DAY_ONE.date(), 1, 1, 0, 1, 1), ("a", DAY_TWO.date(), 1, 1, 0, 5, 5)],
    )
    third_source = write_source_tables(
        tmp_path / "third", queue_messages=[(6, "c", None, DAY_ONE)]
    )
    manifest_df = queue.archive_messages(spark, third_source, destination)
    assert_rows_equal(
        manifest_df,
        [("c", DAY_ONE.date(), 1, 1, 0, 6, 6), ("a", DAY_TWO.date(), 1, 1, 0, 5, 5)],
    )


def test_failed_write_falls_back_without_leaving_partial_output(spark, tmp_path):
    def fail_on_last_row(batch_df):
        batch_df.filter("id < 7 OR raise_error('disk full')").write.parquet(
            f"{tmp_path}/first"
        )

    sinks = {
        "first": fail_on_last_row,
        "second": lambda batch_df: batch_df.write.parquet(f"{tmp_path}/second"),
    }
    assert write_with_fallback(spark.range(8), sinks) == "second"
    assert not list(tmp_path.glob("first/*.parquet"))
    written_rows = records(spark.read.parquet(f"{tmp_path}/second"))
    assert len(written_rows) == 8
    assert all(
        row["attempt"] == 2 and "disk full" in row["fallback_error"]
        for row in written_rows
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\x00",
        " ",
        "\t",
        "a",
        "null",
        "é",
        "\N{BYTE ORDER MARK}",
        "#",
        "'",
        "\x85",
    ]

    def generate_text():
        return rng.choice(
            [None] + ["".join(rng.choices(tokens, k=rng.randint(0, 4)))] * 9
        )

    rows = [
        (generate_text(), generate_text(), generate_text()) for _ in range(5000)
    ] + [("a", "b", "c"), (None, None, None)]
    schema = "a string, b string, c string"
    write_files(
        create_dataframe(spark, schema, rows),
        f"{tmp_path}/out",
        file_format,
        compression="gzip",
    )
    assert_rows_equal(
        read_files(spark, f"{tmp_path}/out/*.gz", file_format, schema), rows
    )


@pytest.mark.parametrize(
    ("file_format", "content", "broken"),
    [
        ("csv", "n,s\n1,a\nx,b\n", "x,b"),
        ("json", '{"n":1,"s":"a"}\n{"n":\n', '{"n":'),
    ],
)
def test_permissive_read_keeps_malformed_records(
    spark, tmp_path, file_format, content, broken
):
    (tmp_path / "extract").write_text(content)
    rows = records(
        read_files_permissive(
            spark, str(tmp_path), file_format, StructType.fromDDL("n int, s string")
        )
    )
    assert [
        (row["n"], row[MALFORMED_COLUMN] and row[MALFORMED_COLUMN].strip())
        for row in rows
    ] == [(1, None), (None, broken)]


def test_protected_pii_is_reproducible_only_with_secrets(spark, source, destination):
    # Dummy credentials for this test only.
    secret = "a secret that only this test uses"
    key = "a key that only this test uses"

    def build_expected_row(user):
        username, email, phone, created_at = (
            user[column] for column in ("username", "email", "phone", "created_at")
        )
        masked_digit_count = max(0, len(re.findall("[0-9]", phone or "")) - 4)
        return (
            user["row_id"],
            (
                None
                if username is None
                else hmac.new(secret.encode(), username.encode(), "sha256").hexdigest()
            ),
            (
                None
                if email is None
                else hashlib.sha256(f"demo-salt:{email.lower()}".encode()).hexdigest()
            ),
            (
                re.sub("[0-9]", "*", phone, count=masked_digit_count)
                if masked_digit_count
                else phone
            ),
            phone,
            created_at and date(created_at.year, created_at.month, 1),
        )

    protected_df = privacy.protect_pii(
        spark, source, destination, secret=secret, key=key
    )
    decrypted_df = protected_df.withColumn(
        "phone_encrypted", decrypt(col("phone_encrypted"), key)
    )
    assert_rows_equal(
        decrypted_df, map(build_expected_row, source_rows(source, "raw_users"))
    )
    assert protected_df.filter(
        decrypt(col("phone_encrypted"), "another key").isNotNull()
    ).isEmpty()


def test_protect_pii_raises_when_secret_is_missing(
    spark, source, destination, monkeypatch
):
    monkeypatch.delenv(privacy.PSEUDONYM_SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=privacy.PSEUDONYM_SECRET_VARIABLE):
        privacy.protect_pii(spark, source, destination)
