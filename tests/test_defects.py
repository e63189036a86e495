import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from scourline.operators.defects import CASINGS, WHITESPACE_PADDINGS
from scourline.plans.defects import practice, scenarios
from tests.support import assert_rows_equal, records, source_rows, write_source_tables

INJECTION_JOBS = [
    job for name, job in vars(scenarios).items() if name.startswith("inject_")
]
STRFTIME_DIRECTIVES = {"yyyy": "%Y", "MMMM": "%B", "MMM": "%b", "MM": "%m", "dd": "%d"}


def assert_matches_distribution(values, shares):
    """Assert that each value's count is within five binomial standard deviations of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(shares)
    for value, share in shares.items():
        expected = counts.total() * share
        assert (
            abs(counts[value] - expected) <= 5 * math.sqrt(expected * (1 - share)) + 1
        ), value


def uniform_shares(values, total=1.0):
    return dict.fromkeys(values, total / len(values))


def index_rows_by_key(source, table):
    return {next(iter(row.values())): row for row in source_rows(source, table)}


def format_date(day, date_format):
    return day.strftime(
        re.sub(
            "|".join(STRFTIME_DIRECTIVES),
            lambda match: STRFTIME_DIRECTIVES[match[0]],
            date_format,
        )
    )


@pytest.fixture(scope="module")
def reversed_source(source, tmp_path_factory):
    tables = {
        name: source_rows(source, name)[::-1]
        for name in ("customer", "orders", "part", "raw_users", "raw_sales")
    }
    return write_source_tables(tmp_path_factory.mktemp("reversed"), **tables)


@pytest.fixture(params=["source", "larger_source"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("scenario", INJECTION_JOBS)
def test_injection_depends_on_seed_not_row_order(
    spark, source, reversed_source, scenario
):
    dirty_rows = records(scenario(spark, source))
    assert_rows_equal(scenario(spark, reversed_source), dirty_rows)
    assert Counter(map(repr, records(scenario(spark, source, seed=1)))) != Counter(
        map(repr, dirty_rows)
    )


def test_inject_duplicates(spark, tables):
    customers = index_rows_by_key(tables, "customer")
    copies = defaultdict(list)
    for row in records(scenarios.inject_duplicates(spark, tables)):
        copies[row.pop("scenario"), row["c_custkey"]].append(row.pop("copy_number"))
        assert row == customers[row["c_custkey"]]
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for copy_numbers in copies.values()
    )
    assert_matches_distribution(
        (len(copies["once", key]) for key in customers), {1: 0.9, 2: 0.1}
    )
    assert_matches_distribution(
        (len(copies["many", key]) for key in customers),
        {1: 0.5} | uniform_shares([2, 3, 4], 0.5),
    )


def test_inject_orphans(spark, tables):
    max_custkey = max(index_rows_by_key(tables, "customer"))
    dirty_rows = records(scenarios.inject_orphans(spark, tables))
    assert_matches_distribution(
        (row["injected"] for row in dirty_rows), {True: 0.3, False: 0.7}
    )
    for row in dirty_rows:
        if row["injected"]:
            assert 0 < row["o_custkey"] - max_custkey <= 100_000
        else:
            assert row["o_custkey"] == row["original_custkey"]


def test_inject_nulls(spark, larger_source):
    null_rates = {
        "c_name": 0.1,
        "c_mktsegment": 0.2,
        "c_acctbal": 0.25,
        "c_nationkey": 0.3,
    }
    customers = index_rows_by_key(larger_source, "customer")
    dirty_rows = records(scenarios.inject_nulls(spark, larger_source))
    assert all(
        row[column] in (None, customers[row["c_custkey"]][column])
        for row in dirty_rows
        for column in null_rates
    )
    for columns in [*combinations(null_rates, 1), *combinations(null_rates, 2)]:
        rate = math.prod(null_rates[column] for column in columns)
        assert_matches_distribution(
            (all(row[column] is None for column in columns) for row in dirty_rows),
            {True: rate, False: 1 - rate},
        )


def test_inject_text_types(spark, tables):
    orders = index_rows_by_key(tables, "orders")
    format_indexes = defaultdict(list)
    for row in records(scenarios.inject_text_types(spark, tables)):
        _, custkey, status, price, order_date, _ = orders[row["o_orderkey"]].values()
        date_formats = (
            "yyyy-MM-dd",
            "MM/dd/yyyy",
            "dd-MM-yyyy",
            "MMMM dd, yyyy",
            "yyyyMMdd",
        )
        candidates_by_column = {
            "amount": price is not None
            and math.isfinite(price)
            and [
                f"{price:.2f}",
                f"${price:.2f}",
                f"{price:.4f}",
                str(int(price)),
            ],
            "order_date": order_date
            and [format_date(order_date, date_format) for date_format in date_formats],
            "is_final": status
            and (
                ["true", "True", "1", "yes"]
                if status == "F"
                else ["false", "False", "0", "no"]
            ),
            "customer_key": custkey is not None
            and [str(custkey), f"{custkey:0{11 if custkey < 0 else 10}d}"],
        }
        for column, candidates in candidates_by_column.items():
            if candidates:
                format_indexes[column].append(candidates.index(row[column]))
            else:
                assert row[column] is None
    for column, format_count in {"amount": 4, "order_date": 5, "is_final": 4}.items():
        assert_matches_distribution(
            format_indexes[column], uniform_shares(range(format_count))
        )
    assert_matches_distribution(format_indexes["customer_key"], {0: 0.6, 1: 0.4})


def test_inject_date_formats(spark, tables):
    dirty_rows = records(scenarios.inject_date_formats(spark, tables))
    date_formats = {row["date_layout"] for row in dirty_rows}
    assert len(date_formats) == 11
    assert_matches_distribution(
        (row["date_layout"] for row in dirty_rows), uniform_shares(date_formats)
    )
    for row in dirty_rows:
        original = row["original_date"]
        date_format = row["date_layout"]
        is_swapped = (
            original
            and original.day <= 12
            and date_format in ("dd/MM/yyyy", "MM-dd-yyyy")
        )
        assert row["date_text"] == (original and format_date(original, date_format))
        assert row["recovered_date"] == (
            date(original.year, original.day, original.month)
            if is_swapped
            else original
        )


def test_inject_casing(spark, tables):
    parts = index_rows_by_key(tables, "part")
    dirty_rows = records(scenarios.inject_casing(spark, tables))
    style_pairs = [
        (name_style, brand_style) for name_style in CASINGS for brand_style in CASINGS
    ]
    assert_matches_distribution(
        ((row["name_style"], row["brand_style"]) for row in dirty_rows),
        uniform_shares(style_pairs),
    )
    mixed_case_letters = []
    for row in dirty_rows:
        name = parts[row["p_partkey"]]["p_name"]
        style = row["name_style"]
        if name is None or style == "original":
            assert row["p_name"] == name
        elif style == "mixed":
            assert row["p_name"].lower() == name.lower()
            mixed_case_letters += filter(str.isalpha, row["p_name"])
        else:
            assert row["p_name"] == getattr(name, style)()
    assert_matches_distribution(
        map(str.isupper, mixed_case_letters), uniform_shares([True, False])
    )


def test_inject_whitespace(spark, larger_source):
    parts = index_rows_by_key(larger_source, "part")
    paddings = []
    for row in records(scenarios.inject_whitespace(spark, larger_source)):
        for column in ("p_name", "p_brand", "p_type"):
            leading, _, trailing = row[column].partition(
                parts[row["p_partkey"]][column]
            )
            paddings.append((leading, trailing))
    shares = {"": 0.6} | uniform_shares(WHITESPACE_PADDINGS, 0.4)
    assert_matches_distribution(
        paddings,
        {
            (leading, trailing): shares[leading] * shares[trailing]
            for leading in shares
            for trailing in shares
        },
    )


def test_inject_bad_emails(spark, tables):
    defects = []
    for row in records(scenarios.inject_bad_emails(spark, tables)):
        original = row["original_email"]
        if original is None or original.count("@") != 1:
            assert (row["email"], row["defect"]) == (original, 0)
            continue
        local_part, domain = original.split("@")
        templates = "{0}@{1}|{0}|{0}@|@{1}|{0}@@{1}|{0} @{1}|{0}@{2}|{0}@.{1}|.{0}@{1}|{0}@{1}.|N/A|none|-|".split(
            "|"
        )
        if row["defect"] == 14:
            assert re.fullmatch("[0-9]+(-[0-9]+)+", row["email"])
        else:
            assert row["email"] == templates[row["defect"]].format(
                local_part, domain, domain.split(".")[0]
            )
        defects.append(row["defect"])
    assert_matches_distribution(defects, {0: 0.7} | uniform_shares(range(1, 15), 0.3))


def test_combined_defects_cover_all_severities(spark, data_dir):
    rules = "negative_price negative_quantity discount_over_100 future_date invalid_age invalid_rating".split()
    dirty_rows = records(
        scenarios.inject_combined_defects(spark, str(data_dir / "sf0.1"))
    )
    defects_per_row = [
        [rule for rule in rules if rule in row["defects"]] for row in dirty_rows
    ]
    assert all(
        row["validation_errors"] == row["defects"] == ",".join(defects)
        for row, defects in zip(dirty_rows, defects_per_row)
    )
    assert_matches_distribution(
        map(len, defects_per_row), {0: 0.8} | uniform_shares(range(1, 7), 0.2)
    )
    assert_matches_distribution(
        (tuple(defects) for defects in defects_per_row if len(defects) == 2),
        uniform_shares(list(combinations(rules, 2))),
    )
    assert {
        (len(defects), row["severity"], row["destination"])
        for row, defects in zip(dirty_rows, defects_per_row)
    } == {
        (0, "none", "sales_validated"),
        (1, "low", "sales_review_queue"),
        *((count, "medium", "sales_review_queue") for count in (2, 3)),
        *((count, "high", "sales_high_priority") for count in (4, 5, 6)),
    }


def test_inject_all_writes_tables_and_reports_row_counts(spark, source, destination):
    counts_df = practice.inject_all(spark, source, destination, seed=7)
    customers = index_rows_by_key(source, "customer")
    parts = index_rows_by_key(source, "part")
    defect_predicates = {
        "inject_duplicates": lambda row: row["copy_number"] > 0,
        "inject_orphans": lambda row: row["injected"],
        "inject_bad_emails": lambda row: row["defect"] != 0,
        "inject_out_of_range": lambda row: row["defect"] != "",
        "inject_special_text": lambda row: row["kind"] != "none",
        "inject_nulls": lambda row: row != customers[row["c_custkey"]],
        "inject_casing": lambda row: row | parts[row["p_partkey"]]
        != parts[row["p_partkey"]] | row,
        "inject_whitespace": lambda row: row | parts[row["p_partkey"]]
        != parts[row["p_partkey"]] | row,
        **dict.fromkeys(
            ["inject_text_types", "inject_date_formats", "pack_lists", "denormalize"],
            bool,
        ),
    }
    rows_by_table = {
        name: records(spark.read.parquet(f"{destination}/raw/{name}"))
        for name in defect_predicates
    }
    assert_rows_equal(
        counts_df,
        [
            (name, len(rows), sum(map(defect_predicates[name], rows)))
            for name, rows in rows_by_table.items()
        ],
    )
    assert_rows_equal(
        scenarios.inject_nulls(spark, source, seed=7), rows_by_table["inject_nulls"]
    )


def test_inject_special_text(spark, tables):
    def match_unicode_name(*keywords):
        return lambda text: any(
            keyword in unicodedata.name(char, "")
            for char in text
            for keyword in keywords
        )

    predicates = {
        "accents": match_unicode_name("LETTER A WITH", "LETTER E WITH"),
        "cjk": match_unicode_name("CJK"),
        "cyrillic": match_unicode_name("CYRILLIC"),
        "rtl": match_unicode_name("ARABIC", "HEBREW"),
        "emoji": lambda text: ord(max(text)) > 0xFFFF,
        "breaks": re.compile("[\n\t]").search,
        "quotes": re.compile("['\"]").search,
        "null_word": re.compile("NULL|null").fullmatch,
        "markup": re.compile("<script>").search,
        "nul": re.compile("\x00").search,
    }
    dirty_rows = records(scenarios.inject_special_text(spark, tables))
    assert_matches_distribution(
        (row["kind"] for row in dirty_rows),
        {"none": 0.7} | uniform_shares(predicates, 0.3),
    )
    for row in dirty_rows:
        assert (
            row["c_name"] == row["original_name"]
            if row["kind"] == "none"
            else predicates[row["kind"]](row["c_name"])
        )
