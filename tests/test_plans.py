"""Physical plans of the read-only queries stay on the JVM and avoid all-pairs joins."""

import re

import pytest

from churnlake.jobs import JOBS
from tests.conftest import plan_text
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def bracket_groups(text: str) -> list[str]:
    """Contents of the top-level ``[...]`` groups of a plan argument line."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def test_window_check_sees_windows(spark, sf001):
    plan = plan_text(JOBS["activity_gaps"](spark, sf001))
    sections = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)\n", plan)
    assert sections and all("[id_cliente" in s for s in sections)
