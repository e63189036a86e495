import decimal
import json
import random
import re
from datetime import datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, size
from scourline.functions import variants
from scourline.functions.json_nodes import extract_json_nodes
from scourline.operators.documents import FieldSpec, validate_json
from scourline.plans.messages import checking, fields, routing
from tests import brute_force
from tests.brute_force import read_distinct_messages, get_typed_field, parse_strict_json
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    records,
    write_source_tables,
)

NOON = datetime(2025, 6, 28, 12)


def events(directory, *payloads):
    return write_source_tables(
        directory,
        queue_messages=[
            (n, "events", None, NOON, None, payload)
            for n, payload in enumerate(payloads)
        ],
    )


def test_url_parsing_matches_standard_library(spark, source):
    def url_decode(text):
        return None if re.search("%(?![0-9a-fA-F]{2})", text) else unquote_plus(text)

    expected = []
    for message in read_distinct_messages(source, "events"):
        url = get_typed_field(parse_strict_json(message["payload"]), "url", str)
        if url is None:
            continue
        parts = re.fullmatch(
            r"([A-Za-z]+)://([A-Za-z0-9.-]+)(?::([0-9]{1,5}))?(/[^?#]*)?(?:\?([^#]*))?(?:#(.*))?",
            url,
        )
        if not parts or " " in url:
            expected.append((message["message_id"], 0, False, *[None] * 7))
            continue
        components = (
            True,
            parts[1].lower(),
            parts[2].lower(),
            parts[3] and int(parts[3]),
            parts[4],
            parts[6],
        )
        query_params = [
            param.partition("=")[::2] for param in (parts[5] or "").split("&") if param
        ]
        rows = [
            (index, *components, *map(url_decode, pair))
            for index, pair in enumerate(query_params, 1)
        ]
        expected += [
            (message["message_id"], *row)
            for row in rows or [(0, *components, None, None)]
        ]
    assert_rows_equal(fields.expand_urls(spark, source), expected)


def parse_bundle_elements(bundle_format, payload):
    def build_element(value, key=None):
        return {
            "archive_key": key,
            "element_json": json.dumps(value),
            "device": get_typed_field(value, "device", str),
        }

    if not payload:
        return None
    document = parse_strict_json(payload)
    if bundle_format == "json_array" and isinstance(document, list):
        return [build_element(value) for value in document]
    if bundle_format == "json_map" and isinstance(document, dict):
        return [build_element(document[key], key) for key in sorted(document)]
    if bundle_format == "lines":
        return [{"line_text": line} for line in payload.split("\n") if line]
    rows = brute_force.parse_csv_rows(payload) if bundle_format == "csv" else None
    if rows and len(set(map(len, rows))) == 1:
        return [build_element(dict(zip(rows[0], row))) for row in rows[1:]]
    return None


def test_json_parsers_match_standard_library_on_fuzzed_input(spark):
    rng = random.Random(6)
    original = (
        '{"a": [1, -2.50e+3, true, null], "b": {"a": "x\\n\\u00e9", "c": {}}, "c": 0}'
    )
    samples = []
    for _ in range(5000):
        offset = rng.randrange(len(original) + 1)
        random_chars = rng.choices('{}[],:"\\ \t\x0c01.e-+a/N', k=rng.randint(0, 2))
        samples.append(
            original[:offset]
            + "".join(random_chars)
            + original[offset + rng.randint(0, 3) :]
        )
    text_col = col("text")
    actual_df = create_dataframe(spark, "text string", zip(samples)).select(
        text_col,
        variants.parse_json(text_col).isNotNull().alias("parsed"),
        variants.parse_json(variants.quote_numbers(text_col))
        .isNotNull()
        .alias("parsed_with_quoted_numbers"),
        (size(extract_json_nodes(text_col)) > 0).alias("walked"),
    )
    assert_rows_equal(
        actual_df,
        [
            (text, *[parse_strict_json(text) is not brute_force.INVALID] * 3)
            for text in samples
        ],
    )


def test_arbitrary_precision_amounts_are_rounded_exactly(spark, tmp_path):
    rng = random.Random(5)
    literals = [
        "1e-400",
        "-1e-60",
        "1e400",
        "0e99",
        "1.004" + "9" * 50,
        "5." + "0" * 50 + "1",
        "-0.005",
        "100e-2",
    ]
    literals += [
        f"{rng.randint(-99999, 99999)}.{rng.randint(0, 99)}5E{rng.randint(-9, 6)}"
        for _ in range(200)
    ]

    def round_to_int32(value, rounding):
        rounded = int(value.to_integral_value(rounding))
        return rounded if -(2**31) <= rounded < 2**31 else None

    expected = []
    with decimal.localcontext(prec=100):
        for message_id, amount in enumerate(map(decimal.Decimal, literals)):
            rounding_cases = [
                (amount * 100, "ROUND_HALF_UP"),
                (amount, "ROUND_FLOOR"),
                (amount, "ROUND_CEILING"),
            ]
            integers = [round_to_int32(*case) for case in rounding_cases]
            expected.append(
                (
                    message_id,
                    *integers,
                    None in integers,
                    float(abs(amount).log10()) if amount else None,
                )
            )
    source = events(
        tmp_path,
        *(
            f'{{"a":{{"amount":1e1}},"b":"\\"2e2","amount": {literal}}}'
            for literal in literals
        ),
    )
    assert_rows_equal(fields.conform_numbers(spark, source), expected)


def test_fingerprints_compare_numbers_exactly(spark, tmp_path):
    equivalent_literals = [
        ["1.5", "15e-1", "1.5" + "0" * 50],
        ["0", "-0e999"],
        ["1e400", "10e399"],
        ["1e401"],
    ]
    equivalent_literals += [
        ["9007199254740993", "9.007199254740993e15"],
        ["9007199254740992"],
    ]
    source = events(
        tmp_path,
        *(
            f'{{"amount":{literal}}}'
            for group in equivalent_literals
            for literal in group
        ),
    )
    groups_df = checking.dedupe_by_fingerprint(spark, source).filter(
        "strategy = 'fingerprint'"
    )
    assert_rows_equal(
        groups_df.drop("strategy"), [(0, 3), (3, 2), (5, 2), (7, 1), (8, 2), (10, 1)]
    )


def test_routing_writes_payload_to_each_matching_destination(
    spark, tmp_path, destination
):
    payload = '{"type":"payment","amount":10001,"priority":"high","region":"eu"}'
    routing.route_messages(spark, events(tmp_path, payload), destination, strict=True)
    for name in ("fraud", "large_transactions", "priority_events"):
        partition_path = f"{destination}/clean/events_routed/destination={name}"
        assert_rows_equal(
            spark.read.parquet(partition_path).select("payload"), [(payload,)]
        )


def test_dropped_messages_are_recorded_with_failed_step(spark, tmp_path, destination):
    checking.try_catch_steps(
        spark, events(tmp_path, None, "x" * 401, "x" * 400, "{}"), destination
    )
    assert_rows_equal(
        spark.read.parquet(f"{destination}/rejected/events_dropped"),
        [(0, "size"), (1, "size"), (2, "parse")],
    )


def test_merged_schema_reports_schema_drift(spark, tmp_path, destination):
    checking.profile_json_schema(
        spark,
        events(tmp_path, '{"a":1,"b":null}', '{"a":"1","b":true}', "x"),
        destination,
    )
    assert_rows_equal(
        spark.read.parquet(f"{destination}/reports/json_schemas"),
        [
            ("events", "$", ["object"], False, False),
            ("events", "$.a", ["number", "string"], False, True),
            ("events", "$.b", ["bool"], True, False),
        ],
    )


def test_deeply_nested_documents_are_fully_flattened(spark, tmp_path):
    source = events(tmp_path, '{"region":"eu","a":' + "[" * 40 + "7" + "]" * 40 + "}")
    leaves = {
        row["json_path"]: row["number_value"]
        for row in records(fields.flatten_json(spark, source))
    }
    assert leaves == {"region": None, "a" + ".0" * 40: 7.0}


def test_field_specs_validate_ranges_and_objects(spark):
    spec = {
        "n": FieldSpec("number", minimum=1, maximum=2),
        "o": FieldSpec("object", required=True),
    }
    expected = [
        ('{"n":2,"o":{}}', ""),
        ('{"n":2.5,"o":[]}', "n,o"),
        ('{"n":null}', "o"),
        ("[]", "not_object"),
    ]
    assert_rows_equal(
        validate_json(create_dataframe(spark, "text string", expected), "text", spec),
        expected,
    )


def test_malformed_event_lines_are_quarantined_with_source_file(
    spark, tmp_path, destination
):
    (tmp_path / "a.jsonl").write_text(
        '{"event_id":"e","type":1,"user":{"id":7},"amount":2}\n \t\n{"event_id":\n'
    )
    (tmp_path / "b.jsonl").write_text('[]\r\n{"user":{"id":7.0},"region":"eu"}')
    for _ in range(2):
        ingested_df = checking.ingest_event_files(
            spark, f"{tmp_path}/*.jsonl", destination
        )
    assert_rows_equal(
        ingested_df,
        [{"event_id": "e", "user_id": 7, "amount": 2.0}, {"region": "eu"}]
        + [{"malformed_line": line} for line in ('{"event_id":', "[]")],
    )
    quarantined = records(
        spark.read.parquet(f"{destination}/rejected/event_lines_malformed")
    )
    file_by_line = {
        row["malformed_line"]: row["source_file"].rpartition("/")[2]
        for row in quarantined
    }
    assert file_by_line == {'{"event_id":': "a.jsonl", "[]": "b.jsonl"}


def test_flattening_and_profiling_support_arbitrary_nesting_depth(spark, tmp_path):
    depth = 12_000
    payload = '{"a":' + "[" * depth + "7" + "]" * depth + "}"
    messages = [
        (1, "events", None, NOON, None, payload),
        (2, "events", None, NOON, None, payload[:-2] + "}"),
    ]
    source = write_source_tables(tmp_path, queue_messages=messages)
    leaves = [
        (1, "a" + ".0" * depth, "number", None, 7.0),
        (1, "region", "string", "unknown", None),
    ]
    assert_rows_equal(fields.flatten_json(spark, source), leaves)
    type_counts_df = (
        checking.profile_json_schema(spark, source).groupBy("value_type").count()
    )
    assert_rows_equal(
        type_counts_df, [("object", 1), ("array", depth), ("number", 1), ("invalid", 1)]
    )
