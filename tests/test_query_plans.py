"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import pytest
from scourline.plans.logs import analysis
from scourline.plans.messages import checking, fields, routing
from tests.support import get_physical_plan, settings


def job_name(job):
    return getattr(job, "__name__", None)


@pytest.mark.parametrize(
    "job",
    [
        fields.normalize_timestamps,
        fields.expand_urls,
        checking.dedupe_by_fingerprint,
        routing.lookup_enrich,
    ],
    ids=job_name,
)
def test_payloads_are_parsed_once(spark, source, job):
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        assert get_physical_plan(job(spark, source)).count("parseJson") == 1


def test_app_filter_is_pushed_down_and_each_pattern_is_evaluated_once(spark, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(analysis.cloud_task_outcomes(spark, source))
    assert "StringContains(raw_text, cloudmgrd)" in plan
    assert plan.count("regexp_replace") == 2


def test_filtered_xml_is_parsed_once(spark, source):
    assert (
        get_physical_plan(analysis.failed_login_bursts(spark, source)).count(
            "ArrowEvalPython"
        )
        == 1
    )
