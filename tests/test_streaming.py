"""Tests for streaming jobs under restarts, replays and out-of-order data."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from cinelake.plans.reports.sql import TOP_GENRE_PER_DECADE
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.dump_files import read_dump_stream
from cinelake.sources.keyed_table import KeyedTable
from cinelake.sources.schemas import CREDITS, PEOPLE, RATINGS, READINGS, TITLES
from cinelake.streaming import sql
from cinelake.streaming.credits import ActorTotals, CostarLinks
from cinelake.streaming.dumps import DumpLoader
from cinelake.streaming.rankings import BestTitles, TopActors, TopGenres
from cinelake.streaming.ratings import CurrentRatings, DailyActivity, RatingJumps
from cinelake.streaming.replay import replay
from tests.catalogues import make_credits, make_df, make_reading
from tests.compare import assert_matches_sql, sorted_rows

# Job class -> (streaming source table, static tables, SQL for the expected final result).
JOBS = {
    TopActors: ("credits", ["people"], sql.NAMED_TOP_ACTORS),
    TopGenres: ("titles", [], TOP_GENRE_PER_DECADE),
    BestTitles: ("readings", ["titles", "ratings"], sql.CURRENT_BEST_TITLES),
    ActorTotals: ("credits", ["titles", "ratings"], sql.ACTOR_TOTALS),
    CostarLinks: ("credits", [], sql.COSTAR_LINKS),
    CurrentRatings: ("readings", ["ratings"], sql.CURRENT_RATINGS),
    DailyActivity: ("readings", ["titles"], sql.DAILY_ACTIVITY),
    RatingJumps: ("readings", [], sql.RATING_JUMPS),
}


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that sends rows to a job as one batch and returns the job's result."""

    def send_batch(job, rows, schema=READINGS):
        make_df(spark, rows, schema).write.mode("append").parquet(f"{tmp_path}/inbox")
        job.catch_up(spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"))
        return job.result()

    return send_batch


@pytest.mark.parametrize("job_type", JOBS)
def test_job_recovers_from_crash_after_write_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    source_table, static_tables, expected_sql = JOBS[job_type]
    catalogue = DataFolder(spark, awkward_dir)
    original_write = KeyedTable._write
    failed_versions = []

    def write_then_fail(table, df, version, *args):
        original_write(table, df, version, *args)
        if version >= 2 and not failed_versions:
            failed_versions.append(version)
            raise OSError("machine lost")

    def create_job():
        return job_type(
            spark, str(tmp_path), *(getattr(catalogue, name) for name in static_tables)
        )

    def catch_up_with_restart(stream_df):
        try:
            create_job().catch_up(stream_df)
        except StreamingQueryException as error:
            assert "machine lost" in str(error)
            create_job().catch_up(stream_df)

    job = create_job()
    monkeypatch.setattr(KeyedTable, "_write", write_then_fail)
    monkeypatch.setattr(job, "catch_up", catch_up_with_restart)
    order_col = "received_at" if source_table == "readings" else None
    assert_matches_sql(
        replay(getattr(catalogue, source_table), job, order_col, 4),
        awkward_dir,
        expected_sql,
    )
    assert failed_versions


def test_delayed_reading_updates_and_retracts_alerts(spark, send, tmp_path):
    def send_and_collect_alerts(rows):
        result_df = send(RatingJumps(spark, f"{tmp_path}/job"), rows)
        return sorted_rows(result_df.selectExpr("update_id", "string(previous_rating)"))

    first_batch = [
        make_reading(1, "t", "5.0", 0),
        make_reading(2, "t", "5.6", 100),
        make_reading(3, "t", "9.0", 110),
    ]
    assert send_and_collect_alerts(first_batch) == [(2, "5.0"), (3, "5.6")]
    delayed_batch = [
        make_reading(4, "t", "5.3", 95, delay=20),
        make_reading(5, "t", "5.7", 105, delay=10),
    ]
    assert send_and_collect_alerts(delayed_batch) == [(3, "5.7")]
    same_event_time = make_reading(6, "t", "1.0", 110, delay=24)
    assert send_and_collect_alerts(
        [same_event_time, make_reading(7, "t", "1.4", 900)]
    ) == [(6, "5.7")]
    assert send_and_collect_alerts(
        [*first_batch, make_reading(8, "t", "9.9", 800, delay=101)]
    ) == [(6, "5.7")]


@pytest.mark.parametrize("job_type", [DailyActivity, RatingJumps])
def test_readings_are_counted_once_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, job_type
):
    _, static_tables, expected_sql = JOBS[job_type]
    catalogue = DataFolder(spark, awkward_dir)
    job = job_type(
        spark, str(tmp_path), *(getattr(catalogue, name) for name in static_tables)
    )
    assert_matches_sql(
        replay(catalogue.readings, job, None, 4), awkward_dir, expected_sql
    )


def test_out_of_order_files_are_not_dropped(spark, send, tmp_path):
    activity_job = DailyActivity(
        spark, f"{tmp_path}/days", make_df(spark, [], TITLES.schema)
    )
    jumps_job = RatingJumps(spark, f"{tmp_path}/jumps")
    in_order_rows = [
        make_reading(n, "t", "5.0", hour)
        for n, hour in enumerate([0, 200, 400, 600, 604])
    ]
    out_of_order_rows = [
        make_reading(7, "t", "9.0", 601),
        make_reading(8, "t", "1.0", 100),
    ]
    for rows in (in_order_rows, out_of_order_rows, out_of_order_rows):
        activity_df, alerts_df = send(activity_job, rows), send(jumps_job, [])
    assert sum(row.n_on_time for row in activity_df.collect()) == 7
    assert sorted(row.update_id for row in alerts_df.collect()) == [1, 4, 7, 8]


def test_title_without_updates_ranks_first_when_top_rating_drops(spark, send, tmp_path):
    titles_df = make_df(
        spark, [(name, None, name, None, None, 1999) for name in "ab"], TITLES.schema
    )
    ratings_df = make_df(spark, [("b", Decimal(6))], RATINGS.schema)
    job = BestTitles(spark, f"{tmp_path}/job", titles_df, ratings_df)
    assert send(job, [make_reading(1, "a", "9.0", 1)]).first().tconst == "a"
    assert send(job, [make_reading(2, "a", "1.0", 0)]).first().tconst == "a"
    assert send(job, [make_reading(3, "a", "5.9", 2)]).first().tconst == "b"


def test_late_readings_table_is_deduplicated(spark, send, tmp_path):
    job = DailyActivity(spark, f"{tmp_path}/job", make_df(spark, [], TITLES.schema))
    late_reading = make_reading(2, "t", "1.0", 1, delay=500)
    send(job, [make_reading(1, "t", "8.0", 0, delay=24), late_reading, late_reading])
    assert sorted_rows(send(job, [late_reading]).drop("observed_day")) == [
        (None, 1, 1, 8.0)
    ]
    assert [row.update_id for row in job.late_readings.read().collect()] == [2]


def test_unranked_actor_can_enter_top_k_while_job_is_running(spark, tmp_path):
    job = TopActors(
        spark, f"{tmp_path}/job", make_df(spark, [("b", "Bo")], PEOPLE.schema), k=1
    )
    (tmp_path / "inbox").mkdir()
    stream_df = spark.readStream.schema(CREDITS.schema).parquet(f"{tmp_path}/inbox")
    query = job.start(stream_df, interval="100 milliseconds")
    try:
        for cast, expected_top_actor in [
            ("aab", (1, "a", None, 2)),
            ("bb", (1, "b", "Bo", 3)),
        ]:
            credits_df = make_df(spark, make_credits({"t": list(cast)}), CREDITS.schema)
            credits_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
            query.processAllAvailable()
            assert sorted_rows(job.result()) == [expected_top_actor]
    finally:
        query.stop()


def test_restarted_loader_processes_only_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("b.tsv", "a.tsv"):
        (tmp_path / "inbox" / name).write_text("header\nt1\t7.25\t3\n")
        job = DumpLoader(spark, f"{tmp_path}/job", RATINGS)
        job.catch_up(read_dump_stream(spark, f"{tmp_path}/inbox"))
    assert sorted_rows(job.result()) == [
        ("t1", Decimal("7.3"), 3, f"{name}.tsv") for name in "ab"
    ]
