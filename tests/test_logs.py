import bz2
import gzip
import random
import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id, substring_index
from scourline.operators.templates import mine_templates
from scourline.plans.diagnostics.sql import USERNAMES
from scourline.plans.logs import analysis, files, sql
from scourline.sources.files import read_lines, read_xml_blocks
from scourline.sources.warehouse import Warehouse
from tests.brute_force import parse_windows_event
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    records,
    count_input_records_per_stage,
    run_sql,
    settings,
    source_rows,
)

NOON = datetime(2025, 6, 28, 12)


def load_windows_events(source):
    windows_rows = [
        row for row in source_rows(source, "device_logs") if row["feed"] == "windows"
    ]
    return [row | parse_windows_event(row["raw_text"]) for row in windows_rows]


@pytest.mark.parametrize("tables", ["source", "larger_source"])
def test_failed_login_bursts_match_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    failures = run_sql(
        source,
        f"""SELECT 'industrial' AS source, user_name, ts, src_ip AS ip_address FROM ({sql.INDUSTRIAL_EVENTS})
        WHERE matched AND mnemonic = 'LOGIN_FAILED'
        UNION ALL SELECT 'audit', username, created_at, ip_address FROM audit_log JOIN ({USERNAMES}) USING (user_id)
        WHERE action_type = 'LOGIN' AND status = 'failure'""",
    ).to_pylist()
    failures += [
        event | {"source": "windows"}
        for event in load_windows_events(source)
        if event.get("event_id") == 4625
    ]
    failures_by_user_hour = defaultdict(list)
    for failure in failures:
        if failure["ts"] and failure["user_name"] is not None:
            hour = failure["ts"].replace(minute=0, second=0, microsecond=0)
            failures_by_user_hour[failure["user_name"].lower(), hour].append(failure)
    expected = [
        (
            *key,
            len(group),
            len({row["ip_address"] for row in group} - {None, "-"}),
            ",".join(sorted({row["source"] for row in group})),
            min(row["ts"] for row in group),
            max(row["ts"] for row in group),
        )
        for key, group in failures_by_user_hour.items()
        if len(group) >= 5
    ]
    assert expected
    assert_rows_equal(analysis.failed_login_bursts(spark, source), expected)


def test_exported_lines_match_expected_format(spark, source):
    (login,) = records(files.export_logs(spark, source).filter("log_id = -2"))
    header = "2024-10-06T02:30:00Z audit-1"
    assert login["industrial_line"] == (
        f"<133>{header} NETWORK-DEVICE: %AUTH-5-LOGIN_SUCCESS: User '1' logged in from FE80::1 via HTTPS"
    )
    assert login["cloud_line"] == (
        f"<134>{header} cloudmgrd[1]: [Originator@6876 sub=CloudTask opID=-2] [User 1] Login_Task on portal (success),"
        " TaskId=task-2"
    )
    assert (
        login["hypervisor_line"]
        == f"<134>{header} hostd: hostd[1]: Event: User 1@FE80::1 logged in via Console"
    )


def test_malformed_records_do_not_affect_adjacent_records(spark, tmp_path, destination):
    # Synthetic records, some intentionally truncated.
    line = "<3>2025-06-28T12:00:00Z host app: text"
    event = '<Event><System><Computer>pc</Computer><TimeCreated SystemTime="2025-06-28T12:00:00Z"/></System></Event>'
    (tmp_path / "a.log").write_bytes(f"{line}\r\n\n<3>cut\r{line}".encode())
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(f"{line}\n".encode()))
    (tmp_path / "a.xml").write_text(f"<Event>\n\n\n\n{event}\n\n\n\n\n\n<Event/>\n\n\n")
    (tmp_path / "b.xml.gz").write_bytes(
        gzip.compress(f"{event}\n\n\n<Ev\n\n\n".encode())
    )

    ingested_df = files.ingest_log_files(
        spark, f"{tmp_path}/*.log*", f"{tmp_path}/*.xml*", destination
    )
    malformed = {"<3>cut": "a.log", "<Event>": "a.xml", "<Ev": "b.xml.gz"}
    assert_rows_equal(
        ingested_df,
        [("other", NOON, "host", line)] * 3
        + [("windows", NOON, "pc", event)] * 2
        + [("windows", None, None, "<Event/>")]
        + [("malformed", None, None, text) for text in malformed],
    )
    quarantined = records(
        spark.read.parquet(f"{destination}/rejected/log_records_malformed")
    )
    assert {
        row["raw_text"]: Path(row["source_file"]).name for row in quarantined
    } == malformed
    assert Path(
        destination, "clean/log_records/dialect=windows/day=2025-06-28"
    ).is_dir()


def test_parsed_logs_are_cached_between_writes(
    spark, tmp_path, destination, monkeypatch
):
    # Synthetic records; the syslog line is intentionally truncated.
    (tmp_path / "a.log").write_text("<3>cut\n\n<3>cut")
    (tmp_path / "empty.log").touch()
    (tmp_path / "a.xml").write_text("<Event/>\n\n\n<Event/>")
    original_store = Warehouse.store
    cache_snapshots = []

    def get_fully_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def store_spy(warehouse, table):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cache_snapshots.append(get_fully_cached_rdd_ids())
        return original_store(warehouse, table)

    monkeypatch.setattr(Warehouse, "store", store_spy)
    ingested_df = files.ingest_log_files(
        spark, f"{tmp_path}/*.log", f"{tmp_path}/*.xml", destination
    )
    assert_rows_equal(
        ingested_df,
        [("malformed", None, None, "<3>cut"), ("windows", None, None, "<Event/>")] * 2,
    )
    cached_before_first_write, cached_before_second_write = cache_snapshots
    assert len(cached_before_second_write - cached_before_first_write) == 1


@pytest.mark.parametrize("split_bytes", [7, 11, 64, 100_000])
def test_xml_blocks_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    blocks = rng.choices(["<E>1</E>", "<E>\n\n<a>2</a>\n</E>", "<E>", "x", "<"], k=100)
    (tmp_path / "events.xml").write_text(
        "".join(block + "\n" * rng.randint(3, 7) for block in blocks)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    ):
        assert_rows_equal(
            read_xml_blocks(spark, f"{tmp_path}/*.xml").select("raw_text"), zip(blocks)
        )


def test_xml_reader_falls_back_to_lines_only_for_ambiguous_splits(spark, tmp_path):
    # Synthetic events.
    event = "<E>\n" + "<a/>\n" * 50 + "</E>"
    (tmp_path / "a.xml").write_text(f"{event}\n\n\n" * 50)
    (tmp_path / "b.xml.gz").write_bytes(gzip.compress(f"{event}\n\n\n\n".encode() * 50))
    # The split boundary in this file falls just after the first of four line feeds.
    (tmp_path / "c d%.xml").write_text("x" * 999 + "\n\n\n\n<E/>\n\n\n<E/>")
    expected = [event] * 100 + ["x" * 999, "<E/>", "<E/>"]

    def read_and_verify():
        assert_rows_equal(
            read_xml_blocks(spark, str(tmp_path)).select("raw_text"), zip(expected)
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert (
            len(expected)
            <= sum(count_input_records_per_stage(spark, read_and_verify))
            <= 5 * len(expected)
        )


@pytest.mark.parametrize("blocks", [0, 40])
def test_uniformly_delimited_blocks_skip_overlap_detection(spark, tmp_path, blocks):
    (tmp_path / "events.xml").write_text("<E/>\n\n\n" * blocks)

    def read_and_verify():
        assert_rows_equal(
            read_xml_blocks(spark, str(tmp_path)).select("raw_text"),
            [("<E/>",)] * blocks,
        )

    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 11, "spark.sql.files.maxPartitionNum": 8},
    ):
        assert sum(count_input_records_per_stage(spark, read_and_verify)) == 3 * blocks


@pytest.mark.parametrize("split_bytes", [5, 100_000])
def test_xml_edge_cases_preserve_all_blocks_including_duplicates(
    spark, tmp_path, split_bytes
):
    # Synthetic files covering tiny and duplicate blocks, byte order marks, carriage returns and empty content.
    rng = random.Random(split_bytes)
    parts = ["x", "é", "<E>", " ", "\r\n", "\n", "\n\n\n", "\n\n\n\n"]
    texts = [
        rng.choice(["", "\ufeff"]) + "".join(rng.choices(parts, k=index % 15))
        for index in range(60)
    ]
    texts.append("\ufeffx\n\n\n\nx\n\n\n")
    formats = [("xml", bytes)] * 8 + [
        ("xml.gz", gzip.compress),
        ("xml.bz2", bz2.compress),
    ]
    expected = []
    for index, text in enumerate(texts):
        suffix, compress = formats[index % len(formats)]
        (tmp_path / f"{index}.{suffix}").write_bytes(compress(text.encode()))
        blocks = (
            block.strip("\n") for block in text.removeprefix("\ufeff").split("\n\n\n")
        )
        expected += [(block, f"{index}.{suffix}") for block in blocks if block]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    ):
        actual_df = read_xml_blocks(spark, str(tmp_path))
    assert_rows_equal(
        actual_df.select("raw_text", substring_index("source_file", "/", -1)), expected
    )


@pytest.mark.parametrize("archives", [1, 4])
@pytest.mark.parametrize(
    "read, separator",
    [(read_lines, "\n"), (read_xml_blocks, "\n\n\n")],
    ids=["lines", "blocks"],
)
def test_compressed_files_are_partitioned_by_uncompressed_size(
    spark, tmp_path, read, separator, archives
):
    # Synthetic records, half of which are duplicates of a single record.
    texts = [f"<E>{index % 2 * index:093}</E>" for index in range(8000)]
    expected = [("<E/>", "plain.txt")]
    (tmp_path / "plain.txt").write_text("<E/>")
    for index in range(archives):
        (tmp_path / f"{index}.txt.gz").write_bytes(
            gzip.compress(separator.join(texts[index::archives]).encode())
        )
        expected += [(text, f"{index}.txt.gz") for text in texts[index::archives]]

    with settings(spark, {"spark.scourline.taskTextBytes": 20_000}):
        actual_df = read(spark, str(tmp_path))
    assert_rows_equal(
        actual_df.select("raw_text", substring_index("source_file", "/", -1)), expected
    )
    partition_sizes_df = actual_df.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("raw_text")).alias("size")
    )
    assert max(row["size"] for row in records(partition_sizes_df)) <= 40_000


def test_skewed_archives_are_partitioned_evenly_and_in_order_in_two_passes(
    spark, tmp_path
):
    line_counts = {"a": 3000, "b": 0, "c": 10, "d": 990}
    lines = {
        name: [f"{name}{index:09}" for index in range(count)]
        for name, count in line_counts.items()
    }
    for name, texts in lines.items():
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    partitions = defaultdict(list)

    def collect_partitions():
        for row in records(
            read_lines(spark, str(tmp_path)).withColumn("task", spark_partition_id())
        ):
            partitions[row["task"]].append(row["raw_text"])

    with settings(spark, {"spark.scourline.taskTextBytes": 2500}):
        assert sum(count_input_records_per_stage(spark, collect_partitions)) == 2 * sum(
            line_counts.values()
        )
    assert max(map(len, partitions.values())) - min(map(len, partitions.values())) <= 2
    ordered_lines = [
        text
        for partition_id in sorted(partitions)
        for text in sorted(partitions[partition_id])
    ]
    assert {
        name: [text for text in ordered_lines if text[0] == name] for name in lines
    } == lines


def test_triage_archives_retained_lines_and_quarantines_malformed_lines(
    spark, source, destination
):
    retained_df = analysis.triage_logs(spark, source, destination)
    tiers = {path.name for path in Path(destination, "clean/log_alerts").glob("tier=*")}
    assert tiers == {"tier=critical", "tier=warning", "tier=info"}
    archived_df = spark.read.schema(retained_df.schema).json(
        f"{destination}/exports/log_archive/day=*/*.json.gz"
    )
    assert_rows_equal(archived_df, records(retained_df))
    malformed = run_sql(
        source,
        f"SELECT * FROM ({sql.PARSED_SYSLOG}) JOIN device_logs USING (record_id) WHERE is_malformed",
    )
    assert_rows_equal(
        spark.read.parquet(f"{destination}/rejected/log_lines_malformed"),
        malformed.to_pylist(),
    )


def test_known_templates_are_recovered(spark):
    names = [
        prefix + suffix for prefix in "bcdfghjklm" for suffix in ("ara", "eno", "ilu")
    ]
    messages = [
        f"Session of {name} opened from 10.0.0.{n} (took {n}.5 s)"
        for n, name in enumerate(names)
    ]
    messages += [
        f"Note: {' '.join(names[n : n + 1 + n % 4])} [end]" for n in range(len(names))
    ]
    messages += [f"Wrote 0x{n:x} to /var/{name}.db" for n, name in enumerate(names)]
    logs_df = create_dataframe(
        spark,
        "app string, message string, ts timestamp_ntz",
        [("a", text, NOON) for text in messages],
    )
    assert_rows_equal(
        mine_templates(logs_df, "app", "message", "ts").select(
            "template", "field_types", "lines"
        ),
        [
            ("Session of <*> opened from <ip> (took <num> s)", "*,ip,num", 30),
            ("Note: <*> [end]", "*", 30),
            ("Wrote <hex> to <path>", "hex,path", 30),
        ],
    )


def matches_any_template(templates, line):
    return any(
        template["app"] == line["app"]
        and re.match(template["pattern"], line["message"])
        for template in templates
    )


def test_templates_cover_all_unrecognized_lines(spark, source, at_any_size):
    unrecognized_lines = run_sql(
        source,
        f"""SELECT app, coalesce(message, raw_text) AS message
        FROM ({sql.PARSED_SYSLOG}) JOIN device_logs USING (record_id) WHERE record_id NOT IN (
            SELECT record_id FROM ({sql.INDUSTRIAL_EVENTS}) WHERE matched
            UNION SELECT record_id FROM ({sql.CLOUD_EVENTS}) WHERE matched
            UNION SELECT record_id FROM ({sql.HYPERVISOR_EVENTS}) WHERE kind <> 'other')""",
    ).to_pylist()
    templates = records(analysis.mine_log_templates(spark, source))
    assert sum(template["lines"] for template in templates) == len(unrecognized_lines)
    for line in unrecognized_lines:
        assert matches_any_template(templates, line), line


def test_templates_generalize_to_held_out_lines(spark, data_dir, larger_source):
    templates = records(
        analysis.mine_log_templates(spark, larger_source).filter(
            "lines >= 3 AND template != '<*>'"
        )
    )
    held_out = run_sql(
        str(data_dir / "sf0.1"),
        f"SELECT app, message FROM ({sql.PARSED_SYSLOG}) WHERE dialect = 'other'",
    )
    match_flags = [
        matches_any_template(templates, line) for line in held_out.to_pylist()
    ]
    assert len(templates) < 40
    assert sum(match_flags) > 0.95 * len(match_flags)
