"""Physical plans: filters and column pruning reach the scan, and nothing runs row by row in Python."""

import contextlib
import io

import pytest

from reelcat.plans import building_blocks as b
from reelcat.plans import queries as q

SLOW_PATHS = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_feed_pushes_the_prefix_filter(spark, data_dir):
    text = plan(q.clean_feed(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(tconst), StringStartsWith(tconst,tt)]" in text


def test_keep_last_aggregates_map_side_before_the_shuffle(spark, data_dir):
    text = plan(b.dedup_keep_last(spark, f"{data_dir}/sf0.001"))
    assert "partial_max_by" in text
    assert text.index("partial_max_by") > text.index("Exchange")  # listed after: runs below the exchange


@pytest.mark.parametrize("job", [q.worst_actors, q.top_directors, q.top_movies, q.genres_by_title_count,
                                 q.updated_contents, q.constraint_report, q.csv_scan_schema, q.parse_wide_feed,
                                 b.join_using_bridge, b.group_set_union])
def test_no_python_rows_and_no_cartesian_products(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert not [p for p in SLOW_PATHS if p in text]


def test_top_k_is_planned_as_a_bounded_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in plan(q.top_movies(spark, f"{data_dir}/sf0.001"))


def test_validation_picks_rule_masks_by_hash_aggregation(spark, data_dir):
    text = plan(q.constraint_report(spark, f"{data_dir}/sf0.001"))
    assert "partial_max_by" in text and "partial_min_by" in text
    assert "SortAggregate" not in text
