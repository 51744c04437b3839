"""The read-only SQL gate and execution over the star."""

import pytest

from conftest import data_dir
from incidentstar.plans import jobs

# Statements written for the test.
CASES = [
    ("SELECT 1", True, True),
    ("  \n\tselect 1 ;  ", True, True),
    ("WITH t AS (SELECT 1 AS a) SELECT a FROM t;", True, True),
    ("with recursive n(x) as (select 1 union all select x + 1 from n where x < 3) select x from n", True, True),
    ("SELECT * FROM no_such_table", True, True),
    ("SELECT 1 -- trailing comment", True, True),
    ("SELECT 1; -- done", True, True),
    ("SELECT ';' AS a; /* all; of it */ ;\n-- done", True, True),
    ("SELECT '; -- x'", True, True),
    ("SELECT 1; -- done\nDROP TABLE races", True, False),
    ("SELECT 1 FROM no_such_table) UNION (SELECT 2", True, False),
    ("selectx FROM incidents", True, False),
    ("SELECT 1; DELETE FROM incidents", True, False),
    ("WITH x AS (SELECT 1) INSERT INTO races SELECT 1, 'Z' FROM x", True, False),
    ("/* note */ SELECT 1", False, False),
    ("(SELECT 1)", False, False),
    ("DELETE FROM incidents", False, False),
    ("DROP TABLE update_log", False, False),
    ("", False, False),
    (None, False, False),
]


def test_refused_statements_change_nothing(spark):
    tables = data_dir("sf0.001")
    store = jobs.star(spark, tables)
    before = {name: df.count() for name, df in store.tables().items()}
    out = jobs.sql_read_only(spark, tables)
    statuses = {r["status"] for r in out.select("status").distinct().collect()}
    assert statuses <= {"ok", "error", "refused"}
    after = {name: df.count() for name, df in store.tables().items()}
    assert before == after
