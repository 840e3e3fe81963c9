"""Every query that has reference SQL returns the same rows as that SQL,
run by DuckDB over the same tables, on two table sets: a regular one and
one full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import bag, diff, duck, spark_rows, sql_rows

from paperlens.plans import catalogue, graphs, intake, links, master_records, mentions, papers, references, search, words

MODULES = (catalogue, papers, graphs, links, master_records, mentions, references, search, words, intake)
CASES = [(m, name) for m in MODULES for name in sorted(m.REFERENCE_SQL)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{request.param}"


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, tables_dir, module, name):
    got = bag(spark_rows(getattr(module, name)(spark, tables_dir)))
    want = bag(sql_rows(duck(tables_dir), module.REFERENCE_SQL[name]))
    assert got == want, diff(got, want)
