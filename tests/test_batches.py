"""A log of many batches is caught up on in few commits, and can be stopped and resumed after any batch."""

import datetime as dt
from decimal import Decimal

import pytest

from keyshelf.functions.changes import even_runs
from test_streams import  T

STATE = {"hidden": [["_seq", "bigint"], ["_deleted", "boolean"]]}


def test_runs_are_even_and_keep_units_whole():
    assert even_runs([(b, 10) for b in range(8)], 4) == [(0, 1), (2, 3), (4, 5), (6, 7)]
    assert even_runs([(3, 1), (9, 100)], 4) == [(3, 3), (9, 9)]
    assert even_runs([], 4) == []
