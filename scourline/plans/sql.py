"""Shared fragments for the ``sql`` modules, which define each job's expected output in DuckDB SQL.

The jobs do not use this SQL. It is an independent reference implementation that the tests compare them against.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMP '2025-07-01 00:00:00'"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
_MONTH_PATTERN = "january|february|march|april|may|june|july|august|september|october|november|december"
_DATE_DIRECTIVE_PATTERNS = {
    "%Y": r"\d{4}",
    "%m": r"\d\d",
    "%d": r"\d\d",
    "%B": f"(?i:{_MONTH_PATTERN})",
    "%b": "[A-Za-z]{3}",
    ".": "[.]",
}


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def unicode_lower(expr: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB's ``lower`` mishandles the dotted I and the final sigma."""
    with_final_sigma = rf"regexp_replace({expr}, '(\pL)\x{{03A3}}(\PL|$)', '\1' || chr(962) || '\2', 'g')"
    return f"lower(replace({with_final_sigma}, chr(304), 'i' || chr(775)))"


def unicode_upper(expr: str) -> str:
    """Return SQL for full Unicode uppercasing; DuckDB's ``upper`` does not expand the sharp s to SS."""
    return f"upper(replace({expr}, chr(223), 'SS'))"


def parse_date_exact(expr: str, date_format: str) -> str:
    """Return SQL that parses a date, or yields NULL unless the input exactly matches the ``strptime`` format."""
    date_regex = date_format
    for directive, pattern in _DATE_DIRECTIVE_PATTERNS.items():
        date_regex = date_regex.replace(directive, pattern)
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '{date_regex}') AND year({parsed}) > 0 THEN {parsed} END"


def concat_matching_names(**conditions: str) -> str:
    """Return SQL that builds a comma-separated list of the names whose conditions are true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"
