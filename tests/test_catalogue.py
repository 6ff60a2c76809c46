"""The catalogue of a live tree: empty folders, damaged files, and only new or changed files opened."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barforge.operators import files as file_ops
from barforge.plans import catalogue
from tests.compare import assert_same_rows, spark_rows
from tests.test_tree import T0, raw_tree


@pytest.fixture(scope="module")
def listed(spark, raw_tree, tmp_path_factory):
    os.makedirs(f"{raw_tree}/ticker=DDD/year=2022", exist_ok=True)
    store = str(tmp_path_factory.mktemp("catalogue"))
    return store, catalogue.update_catalogue(spark, raw_tree, store)


def test_every_file_and_folder_has_its_state(spark, listed):
    rows = {r["path"]: r for r in listed[1].collect()}
    assert {p: (r["state"], r["ticker"], r["year"], r["rows"]) for p, r in rows.items()} == {
        "ticker=AAA/year=2024/part-00000.parquet": ("ok", "AAA", 2024, 3),
        "ticker=AAA/year=2024/part-00001-fix.parquet": ("ok", "AAA", 2024, 1),
        "ticker=AAA/year=2024/part-00002.parquet": ("empty", "AAA", 2024, None),
        "ticker=0700/year=2023/part-00000.parquet": ("ok", "0700", 2023, 2),
        "ticker=BBB/year=bad/data.parquet": ("ok", "BBB", None, 1),
        "ticker=CCC/year=2024/part-00000.parquet": ("damaged", "CCC", 2024, None),
        "ticker=DDD/": ("folder", "DDD", None, None),
        "ticker=DDD/year=2022/": ("folder", "DDD", 2022, None),
    }
    times = lambda path: (rows[path]["first_ts"], rows[path]["last_ts"])
    m = dt.timedelta(minutes=1)
    assert times("ticker=AAA/year=2024/part-00000.parquet") == (T0, T0 + 2 * m)
    assert times("ticker=AAA/year=2024/part-00001-fix.parquet") == (T0 + 3 * m, T0 + 3 * m)  # stored as nanoseconds
    assert times("ticker=0700/year=2023/part-00000.parquet") == (dt.datetime(2023, 6, 1, 14),) * 2  # stored as text


def test_inventory_of_the_live_tree_has_its_empty_folders(listed):
    found = {(r["ticker"], r["year"]): (r["files"], r["empty"]) for r in file_ops.partition_inventory(catalogue.tree_listing(listed[1])).collect()}
    assert found == {("AAA", 2024): (2, False), ("0700", 2023): (1, False), ("CCC", 2024): (1, False), ("DDD", 2022): (0, True)}


def test_files_are_chosen_from_the_catalogue_alone(spark, raw_tree, listed):
    paths = lambda **wanted: sorted(r["path"].split("/")[0] for r in catalogue.choose_files(listed[1], **wanted).collect())
    assert paths(years=[2023]) == ["ticker=0700"] and paths(start=T0 + dt.timedelta(minutes=3)) == ["ticker=AAA"]
    assert paths(end=T0) == ["ticker=0700"] and paths(years=[2024], end=T0 + dt.timedelta(minutes=1)) == ["ticker=AAA"]
    chosen = catalogue.read_chosen_files(spark, raw_tree, catalogue.choose_files(listed[1], years=[2024]))
    assert chosen.count() == 4 and chosen.select("src_file").distinct().count() == 2


def test_second_update_opens_only_new_and_changed_files(spark, tmp_path):
    root, store = str(tmp_path / "raw"), str(tmp_path / "catalogue")
    put = lambda path, ids: spark.range(ids).selectExpr("timestamp_seconds(id) ts").toPandas().to_parquet(f"{root}/{path}")
    for n in range(4):
        os.makedirs(f"{root}/ticker=T{n}/year=2024", exist_ok=True)
        put(f"ticker=T{n}/year=2024/a.parquet", 5)
    first = {r["path"]: r for r in catalogue.update_catalogue(spark, root, store).collect()}
    put("ticker=T0/year=2024/a.parquet", 9)  # changed
    put("ticker=T1/year=2024/b.parquet", 2)  # new
    os.rename(f"{root}/ticker=T2/year=2024/a.parquet", f"{tmp_path}/gone")
    second = {r["path"]: r for r in catalogue.update_catalogue(spark, root, store).collect()}
    opened = sorted(p for p, r in second.items() if p not in first or r["opened_at"] != first[p]["opened_at"])
    assert opened == ["ticker=T0/year=2024/a.parquet", "ticker=T1/year=2024/b.parquet", "ticker=T2/", "ticker=T2/year=2024/"]
    assert second["ticker=T0/year=2024/a.parquet"]["rows"] == 9 and second["ticker=T2/"]["state"] == "folder"
    third = catalogue.update_catalogue(spark, root, store)
    assert_same_rows(spark_rows(third), [tuple(r) for r in second.values()])
