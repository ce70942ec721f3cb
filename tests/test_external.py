"""Batched external lookups, against an in-test stand-in for a DB-API connection
that answers the generated statements from a dictionary (made up for the test)."""

import re
import sys

from pyspark import cloudpickle

from keyshelf.sources.external import batch_statement, lookup_external, quote

ROWS = {(i, f"n{i % 7}"): (i, f"n{i % 7}", f"v{i}") for i in range(3000)}


class StandIn:
    """Connection whose cursor checks each statement's shape and answers it."""

    log = []

    def cursor(self):
        return self

    def execute(self, sql, params):
        n = sql.count("(")
        assert len(params) == 2 * n and n <= 1000
        assert re.match(r'^SELECT "id", "name", "v" FROM "T""x" WHERE \("id" = \? AND "name" = \?\)', sql)
        keys = [tuple(params[i:i + 2]) for i in range(0, len(params), 2)]
        assert keys == sorted(keys) and len(set(keys)) == len(keys)
        self.result = [ROWS[k] for k in keys if k in ROWS]

    def fetchall(self):
        return self.result

    def close(self):
        pass


def test_statement_shape():
    assert quote('a"b') == '"a""b"'
    assert batch_statement("t", ["a"], ["k"], 2) == 'SELECT "a" FROM "t" WHERE ("k" = ?) OR ("k" = ?)'


def test_lookup_external_dedupes_and_batches(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    wanted = [(i, f"n{i % 7}") for i in range(0, 3000, 2)] * 2 + [(5, "missing"), (None, "n1"), (4, None)]
    keys = spark.createDataFrame(wanted, "id bigint, name string")
    out = lookup_external(keys, StandIn, 'T"x', spark.createDataFrame([], "id bigint, name string, v string").schema,
                          ["id", "name"], batch_size=300, partitions=3)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(ROWS[k] for k in set(wanted) if k in ROWS)
