"""Every job with a DuckDB statement returns exactly what the statement returns."""

import pytest

from reelrank.plans import jobs
from reelrank.plans.sql import available, statement
from tests.compare import compare, duck

BATCH_QUERIES = [name for name in available() if hasattr(jobs, name)]
SMALL_SCALE = ["recommend_similar", "ingest_ratings", "similar_movies_all", "parse_catalog_feed",
               "catalog_history", "rating_sessions", "recommend_for_users_stored", "ranking_metrics"]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_statement_on_smallest_tables(spark, tiny, name):
    ok, msg = compare(getattr(jobs, name)(spark, tiny), duck(tiny), statement(name))
    assert ok, msg
