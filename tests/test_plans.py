"""Plan checks: no Python evaluation, filters and projections reach the scan."""

from oracle import data_dir
from shelfline.plans import features, prepare, sequences


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark):
    path = data_dir("sf0.001")
    for job in [
        sequences.next_item_transitions,
        sequences.user_item_sequences,
        prepare.validate_ratings,
        prepare.orphan_ratings,
        features.item_rating_stats,
        features.genre_multi_hot,
    ]:
        plan = _plan(job(spark, path))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark):
    path = data_dir("sf0.001")
    plan = _plan(sequences.positive_filter(spark, path))
    assert "ReadSchema: struct<line_no:bigint,user_id:bigint,isbn:string,book_rating:string>" in plan
    tags = _plan(features.explode_tags(spark, path))
    assert "title" not in tags.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(genres)]" in tags


def test_pair_counting_never_groups_a_reader_in_one_window(spark):
    path = data_dir("sf0.001")
    plan = _plan(sequences.transition_counts(spark, path))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, "pairs come from a window inside range partitions"
    assert all("], [user_id" not in line for line in windows)
