"""Tests that upsert targets are partitioned so that reading or writing one month does not touch the others."""

import re

from pyspark.sql.functions import expr

from hirelake.entities import OFFERS
from hirelake.jobs.refresh import merge_fact
from hirelake.plans.dimensions import FIRST_DAY, LAST_DAY
from hirelake.plans.layers import Layers
from hirelake.queries import gold
from tests.brute_force import (
    index_by_offer_line,
    merge_incrementally,
    filter_past_high_water_marks,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    make_warehouse,
)


def period(day):
    return f"{day:%Y-%m}" if day and FIRST_DAY <= day <= LAST_DAY else "other"


def test_merge_rewrites_only_partitions_with_updated_offers(
    spark, data_dir, specification, tmp_path
):
    warehouse = make_warehouse(spark, data_dir, tmp_path)
    with warehouse.update() as first_run:
        merge_fact(first_run, Layers.of(first_run).loaded(before=gold.FIRST_RUN_TS))
    with warehouse.update() as second_run:
        merge_fact(second_run, Layers.of(second_run))

    stored_rows = specification.loaded_before(gold.FIRST_RUN_TS)["fact_placement"]
    rebuilt_rows = specification["fact_placement"]
    assert_same_rows(
        collect_dicts(warehouse.latest()["fact_placement"]),
        merge_incrementally(stored_rows, rebuilt_rows),
    )

    updates_by_key = index_by_offer_line(
        filter_past_high_water_marks(rebuilt_rows, stored_rows)
    )
    affected_dates = {
        row["offer_date"]
        for key, row in index_by_offer_line(stored_rows).items()
        if key in updates_by_key
    }
    paths_before, paths_after = (
        set(run.tables["fact_placement"].paths) for run in (first_run, second_run)
    )
    assert paths_before & paths_after
    assert len(paths_before - paths_after) == len(set(map(period, affected_dates)))
    assert warehouse.unused_folders() == [
        f"{warehouse.root}/{path}" for path in sorted(paths_before - paths_after)
    ]


def test_upsert_and_filtered_read_skip_unrelated_partitions(spark, warehouse):
    dates_sql = "array('2025-01-05', '2025-01-31', '2025-02-01', '1925-03-01', '9999-12-31', NULL)"
    offers_df = spark.range(6).selectExpr(
        "'J' AS offer_id", "id AS offer_line_id", f"date({dates_sql}[id]) AS offer_date"
    )
    with warehouse.update() as update:
        files_before = set(update.replace("fact_placement", offers_df).inputFiles())
        updated_offer_df = offers_df.filter("offer_line_id = 0").withColumn(
            "offer_date", expr("DATE '2025-02-09'")
        )
        update.upsert("fact_placement", updated_offer_df, OFFERS.keys)
    fact_df = warehouse.latest().with_partitions("fact_placement")

    unchanged_files = files_before.intersection(fact_df.inputFiles())
    assert {re.search("offer_period=([^/]+)", file)[1] for file in unchanged_files} == {
        "2025-02",
        "other",
    }
    february_df = fact_df.filter("offer_period = '2025-02'").select("offer_line_id")
    assert collect_sorted_tuples(february_df) == [(0,), (2,)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*offer_period", get_physical_plan(february_df)
    )
