from pathlib import Path

import pytest

from tablewake.llm.runtime import Scratch, settle
from tablewake.llm.storage import created_whole
from tablewake.session import shared_folder
from tablewake.sources.files import Location
from tests.support import configured, physical_plan


def test_failed_write_leaves_no_visible_file_and_retry_overwrites_output(path):
    with pytest.raises(OSError, match="executor lost"), created_whole(
        f"file:{path}/part"
    ) as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not Path(path, "part").exists()
    for _ in range(2):
        with created_whole(f"file:{path}/part") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in Path(path).glob("[!.]*")] == [b"whole"]


def test_scratch_tables_use_shared_folder_and_materialized_result_survives_cleanup(
    spark,
):
    with Scratch(spark) as scratch:
        scratch_df = scratch.keep(spark.range(3))
        result_df = settle(scratch_df)
        file = Location(spark, scratch_df.inputFiles()[0])
        assert (
            file.qualified().startswith(
                Location(spark, shared_folder(spark)).qualified()
            )
            and file.exists()
        )
    assert not file.exists() and result_df.count() == 3


def test_keep_only_deletes_previous_scratch_table(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.keep_only(spark.range(3))
        second_df = scratch.keep_only(first_df.filter("id > 0"))
        files = [Location(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 2
    assert not files[1].exists()


@pytest.mark.parametrize("limit, is_broadcast", [(40, True), (39, False)])
def test_lookup_is_broadcast_only_within_entry_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("tablewake.llm.runtime.MAX_LOOKUP_ENTRIES", limit)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), Scratch(
        spark
    ) as scratch:
        lookup_df = scratch.lookup(
            spark.range(10).selectExpr("id", "array(1, 2, 3) AS lines")
        )
        assert (
            "Broadcast" in physical_plan(spark.range(99).join(lookup_df, "id"))
        ) == is_broadcast
