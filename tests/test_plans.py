"""Physical plans: no Python evaluation, filters reach the Parquet scan, columns are pruned."""

from __future__ import annotations

from changelane.plans import bitemporal, feed, names, users


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small):
    for job in (users.scd1_users, users.scd2_users_city_untracked, feed.q_feed_live_users_daily,
                users.late_change_report):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_version_filter_is_pushed_down(spark, small):
    text = plan_text(feed.q_changes_since_version(spark, small, 1000))
    assert "PushedFilters: [IsNotNull(_commit_version), GreaterThanOrEqual(_commit_version,1000)]" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(names.q_top_names_per_year(spark, small))
    assert "ReadSchema: struct<year:int,first_name:string,count:int>" in text
    text = plan_text(users.approx_daily_changed_users(spark, small))
    assert "ReadSchema: struct<user_id:bigint,arrived_at:timestamp>" in text


def test_scd1_combines_before_the_shuffle(spark, small):
    text = plan_text(users.scd1_users(spark, small))
    assert "partial_max" in text


def test_no_frame_is_gone_through_again_for_every_row(spark, small):
    # Spark works out a frame from each row to the last one anew for every row: the square of a user's log.
    text = plan_text(bitemporal.users_bitemporal_history(spark, small))
    assert "unboundedpreceding$()" in text and "unboundedfollowing$()" not in text
