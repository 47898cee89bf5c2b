"""Physical plans: no Python evaluation in any query, top-k planned as such,
and scans that read only the columns and rows a query needs."""

from __future__ import annotations

import pytest

from shelfwise.plans import feed_queries, rating_queries, text_queries

PLAIN_QUERIES = [
    (module, name)
    for module in (rating_queries, text_queries, feed_queries)
    for name in sorted(vars(module))
    if name.upper() + "_SQL" in vars(module) or name in (
        "approx_distinct_raters_per_book", "approx_rating_quantiles_by_location", "approx_top_books",
        "sample_ratings_by_rating", "approx_distinct_terms_per_class",
         "export_daily_counts", "delimited_scan",
        "upsert_users", "upsert_books", "upsert_ratings", "users_as_of")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", PLAIN_QUERIES, ids=[n for _, n in PLAIN_QUERIES])
def test_no_python_evaluation(spark, tiny_dir, module, name):
    plan = _plan(getattr(module, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, name


@pytest.mark.parametrize("query", [rating_queries.top_locations, rating_queries.top_users,
                                   rating_queries.top_authors, rating_queries.top_books])
def test_top_k_is_planned_as_top_k(spark, tiny_dir, query):
    df = query(spark, tiny_dir)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, tiny_dir):
    plan = _plan(rating_queries.ratings_per_user(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:string>" in plan
    plan = _plan(text_queries.class_priors(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in plan
    plan = _plan(feed_queries.load_users(spark, tiny_dir))
    assert "EqualTo(feed,users)" in plan


def test_row_level_rating_joins_are_salted(spark, tiny_dir):
    for query in (rating_queries.ratings_with_location, rating_queries.ratings_with_author):
        plan = query(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "_salt" in plan and "xxhash64" in plan
