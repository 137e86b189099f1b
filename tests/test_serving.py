"""Test request queue processing across reruns and restarts."""

import json
import re

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    query_duckdb,
)
from tests.worked_drawer import RUN_TIME, request
from tillwright.operators import requests
from tillwright.plans.statements import get_statement
from tillwright.sources.table import Table

LOG = "".join(
    f"\r\n{step} at 2024-01-05 06:00:00 +0000"
    for step in ("start", "reading start", "finished")
)


def expected_by_drawer(input_dir, query_name):
    return {
        (row["store"], row["dt"], row["ws"]): row
        for row in query_duckdb(input_dir, get_statement(query_name))
    }


def test_mark_completed_is_idempotent(spark):
    queue = make_df(
        spark, "report_requests", [request(1), request(2, status="cancelled")]
    )
    results = requests.get_queue_positions(requests.waiting(queue))
    updated_queue = requests.mark_completed(queue, results, RUN_TIME)
    assert_same_rows(
        collect_dicts(requests.mark_completed(updated_queue, results, RUN_TIME)),
        collect_dicts(updated_queue),
    )
