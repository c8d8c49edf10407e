"""Every query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from compare import diff
from reference import duck

from spendloom import jobs
from spendloom.plans import categorize, fact, marts
from spendloom.sources import statements


SMALL_SCALE = [jobs.categorize, jobs.fact_transactions, jobs.subscriptions, jobs.uncategorized_todo,
               jobs.parse_statement_rows, jobs.txn_hash]
SMALL_SQL = {
    jobs.categorize: categorize.CATEGORIZE_SQL,
    jobs.fact_transactions: fact.FACT_TRANSACTIONS_SQL,
    jobs.subscriptions: marts.SUBSCRIPTIONS_SQL,
    jobs.uncategorized_todo: marts.UNCATEGORIZED_TODO_SQL,
    jobs.parse_statement_rows: statements.PARSE_STATEMENT_ROWS_SQL,
    jobs.txn_hash: statements.TXN_HASH_SQL,
}


@pytest.mark.parametrize("job", SMALL_SCALE, ids=[j.__name__ for j in SMALL_SCALE])
def test_matches_reference_sql_at_sf001(spark, small_dir, job):
    actual = job(spark, small_dir).toPandas()
    expected = duck(small_dir).execute(SMALL_SQL[job]).df()
    assert diff(actual, expected) == ""
