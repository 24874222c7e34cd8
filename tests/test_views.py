"""Catalog views switch between loads atomically, even if the switch is interrupted."""

import uuid
from contextlib import suppress

import pytest

from claimworks.session import temporary_settings
from claimworks.sources import views
from claimworks.sources.storage import create_database
from tests.helpers import explain_plan

TABLES = ("claims", "payments")

# Steps: prepare both views (1-2), switch the current load (3), then simplify both views (4-5).
STEPS, STEPS_TO_SWITCH = 5, 3


@pytest.fixture(scope="module", autouse=True)
def loads(spark, tmp_path_factory):
    for load_db in ("first_load", "second_load", "third_load"):
        create_database(spark, load_db, str(tmp_path_factory.mktemp(load_db)))
        df = spark.range(0, 4, 1, 1).selectExpr(
            "id", f"'{load_db}' AS origin", "id % 2 AS month"
        )
        for table in TABLES:
            df.write.partitionBy("month").bucketBy(2, "id").saveAsTable(
                f"{load_db}.{table}"
            )


@pytest.fixture
def names(spark, tmp_path):
    """Create a fresh database for the views and return its name."""
    database = f"names_{uuid.uuid4().hex}"
    create_database(spark, database, str(tmp_path / "names"))
    return database


def repoint_views(spark, view_db, load_db, stop_after=None):
    completed_steps = []
    original_define = views._define

    def define_or_interrupt(*args):
        if len(completed_steps) == stop_after:
            raise InterruptedError
        completed_steps.append(original_define(*args))

    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        patch.setattr(views, "_define", define_or_interrupt)
        view_to_table = {f"{view_db}.{table}": table for table in TABLES}
        views.switch_views(spark, f"{view_db}.current_load", view_to_table, load_db)


def read_view_origins(spark, view_db):
    claims, payments = (spark.table(f"{view_db}.{table}") for table in TABLES)
    return [row["origin"] for row in claims.union(payments).collect()]


@pytest.mark.parametrize("steps", range(STEPS + 1))
def test_interrupted_switch_is_atomic_and_next_switch_succeeds(spark, names, steps):
    repoint_views(spark, names, "first_load")
    repoint_views(spark, names, "second_load", stop_after=steps)
    expected = ["second_load" if steps >= STEPS_TO_SWITCH else "first_load"] * 8
    assert read_view_origins(spark, names) == expected
    repoint_views(spark, names, "third_load", stop_after=1)
    assert read_view_origins(spark, names) == expected
    repoint_views(spark, names, "third_load")
    assert read_view_origins(spark, names) == ["third_load"] * 8


@pytest.mark.parametrize("steps", [STEPS_TO_SWITCH - 1, STEPS_TO_SWITCH, STEPS])
def test_partition_pruning_and_bucketed_joins_work_during_switch(spark, names, steps):
    repoint_views(spark, names, "first_load")
    repoint_views(spark, names, "second_load", stop_after=steps)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        claims = spark.table(f"{names}.claims").filter("month = 1")
        plan = explain_plan(claims.join(spark.table(f"{names}.payments"), "id"))
    assert "Exchange" not in plan and "Union" not in plan
    assert "PartitionFilters: [isnotnull(month" in plan


def test_switch_replaces_external_table_but_rejects_managed_table(
    spark, names, tmp_path
):
    spark.range(3).write.saveAsTable(f"{names}.claims", path=str(tmp_path / "own"))
    spark.range(3).write.saveAsTable(f"{names}.payments")
    with pytest.raises(ValueError, match="payments"):
        repoint_views(spark, names, "first_load")
    assert [spark.table(f"{names}.{table}").count() for table in TABLES] == [3, 3]

    spark.sql(f"DROP TABLE {names}.payments")
    repoint_views(spark, names, "first_load")
    assert read_view_origins(spark, names) == ["first_load"] * 8
    assert spark.read.parquet(str(tmp_path / "own")).count() == 3
