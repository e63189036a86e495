import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from scourline.plans.cleaning import schedules, sql
from tests.support import assert_rows_equal, records, settings, write_source_tables


def read_output_tables(spark, destination):
    table_dirs = [
        *Path(destination).glob("clean/*"),
        *Path(destination).glob("rejected/*"),
    ]
    return {
        table_dir.name: spark.read.parquet(str(table_dir)) for table_dir in table_dirs
    }


def test_chronological_order_resolves_day_month_ambiguity(spark, tmp_path):
    rows = [
        (1, None, "03/04/2025", "2025-04-10", "2025-03-20"),
        (2, None, "03/04/2025", "soon", None),
    ]
    rows += [
        (3, None, "03/04/2025", "2025-01-01", None),
        (4,),
        (5, None, "03/04/2025", "2025-12-01", None),
    ]
    assert_rows_equal(
        schedules.resolve_ambiguous_dates(
            spark, write_source_tables(tmp_path, raw_schedules=rows)
        ).drop("event_name"),
        [
            (
                1,
                date(2025, 4, 3),
                date(2025, 4, 10),
                date(2025, 3, 20),
                "start_date",
                "",
                "",
                True,
            ),
            (2, date(2025, 3, 4), None, None, "", "start_date", "end_date", True),
            (3, date(2025, 3, 4), date(2025, 1, 1), None, "", "start_date", "", False),
            (4, None, None, None, "", "", "", True),
            (
                5,
                date(2025, 4, 3),
                date(2025, 12, 1),
                None,
                "start_date",
                "start_date",
                "",
                True,
            ),
        ],
    )


def test_context_aware_date_parsing_is_more_accurate_than_format_precedence(
    spark, tmp_path
):
    rng = random.Random(4)
    expected_dates = []
    for _ in range(1000):
        start = date(2025, 1, 1) + timedelta(rng.randrange(365))
        expected_dates.append(
            (
                start,
                start + timedelta(rng.randint(1, 30)),
                start - timedelta(rng.randint(7, 60)),
            )
        )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d-%m-%Y", "%m-%d-%Y"]
    rows = [
        (event_id, None, *(day.strftime(rng.choice(date_formats)) for day in dates))
        for event_id, dates in enumerate(expected_dates)
    ]
    source = write_source_tables(tmp_path, raw_schedules=rows)

    def count_correct_rows(job):
        return sum(
            tuple(row[name] for name in schedules.DATE_COLUMNS)
            == expected_dates[row["event_id"]]
            for row in records(job(spark, source))
        )

    assert count_correct_rows(schedules.normalize_dates) < 750
    assert count_correct_rows(schedules.resolve_ambiguous_dates) > 900
