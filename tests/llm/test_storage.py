"""Tests for the scratch tables that store a job's intermediate results."""

import os

import pyarrow as pa
import pytest

from haysift.cluster import get_checkpoint_dir
from haysift.llm import blocks
from haysift.llm.blocks import store_blocks
from haysift.llm.storage import Scratch
from tests.llm.corpus import documents, generate_text


def test_scratch_cleans_up_files_and_tables_on_failure(spark):
    initial_files = set(os.listdir(get_checkpoint_dir(spark)))

    with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as scratch:
        assert scratch.table(spark.range(5), bucket_by="id").count() == 5
        assert set(os.listdir(get_checkpoint_dir(spark))) > initial_files
        raise ZeroDivisionError

    assert set(os.listdir(get_checkpoint_dir(spark))) == initial_files
    assert not any(
        table.name.startswith("haysift") for table in spark.catalog.listTables()
    )


def test_blocks_of_duplicate_rows_stay_small_and_group_without_shuffle(
    spark, monkeypatch, capsys
):
    def count_rows(block):
        return pa.table({"n_rows": [len(block)]})

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    with Scratch(spark, "test") as scratch:
        blocks_df = store_blocks(
            documents(spark, [(None, generate_text(0, 100))] * 300), scratch
        )
        sizes_df = blocks_df.groupBy("block").applyInArrow(count_rows, "n_rows bigint")
        sizes_df.explain()

        assert (
            blocks_df.select("row_id").distinct().count() == 300
            and max(sizes_df.collect()).n_rows <= 12
        )
        assert "Exchange" not in capsys.readouterr().out
