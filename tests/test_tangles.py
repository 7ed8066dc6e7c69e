"""Randomized tests on hundreds of small registries in one table, each with its own product number.

The label set is small, so nearly every registry has duplicate references, references that are
substrings of others, ties, or cycles, and a single update often splits or merges its families.
"""

from __future__ import annotations

import random

import pytest

from stemline.queries.catalog import QUERIES
from stemline.runtime.parallel import run_concurrently
from tests.support.awkward_data import START, write_tables
from tests.support.compare import assert_same_rows
from tests.support.example import make_code_line
from tests.support.expected import Expected

LABELS = [None, "1", "12", "121", "2", "21", "3", "4", "5"]
LINES_PER_CASE = 9


@pytest.fixture
def tangles(tmp_path) -> Expected:
    rng = random.Random(7)

    def make_line(product: int, line_index: int) -> dict:
        label = rng.choice(LABELS)
        predecessor_label = rng.choice(LABELS)
        based_on = f"P{product}" + (
            f"-{predecessor_label}" if predecessor_label else ""
        )
        target = "SD CT" if rng.random() < 0.93 else "SD MX"
        day = rng.choice([None, *map(str, range(40_000, 40_005))])
        return make_code_line(
            product * 100 + line_index, f"P{product}", label, target, based_on, day
        )

    def make_update(product: int) -> dict:
        timestamps = {"exported_at": START, "received_at": START}
        updated_line = make_line(product, rng.randrange(LINES_PER_CASE + 2))
        return {"update_id": product, "source": "code", **timestamps, **updated_line}

    products = range(900)
    return Expected(
        write_tables(
            tmp_path,
            code_export=[
                make_line(product, n)
                for product in products
                for n in range(LINES_PER_CASE)
            ],
            export_updates=map(make_update, products),
        )
    )


def test_histories_and_refreshed_chains_match_brute_force_model(spark, tangles):
    def make_check(name: str):
        expected = list(getattr(tangles, name)())
        assert len(expected) > 100
        return lambda: assert_same_rows(
            QUERIES[name](spark, tangles.data_dir), expected
        )

    query_names = ["commit_log", "substring_skips", "history_rejects", "refresh_chains"]
    run_concurrently(spark, *map(make_check, query_names))
