import pytest

from haysift.outputs import find_latest_output, resolve_output_dir, publishing


def publish(spark, output_dir, n_rows):
    with publishing(spark, "job", str(output_dir)) as version_dir:
        spark.range(n_rows).write.parquet(f"{version_dir}/numbers")


def count_published_rows(spark, output_dir):
    return spark.read.parquet(
        f"{find_latest_output(spark, str(output_dir))}/numbers"
    ).count()


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = resolve_output_dir(spark, "job")
    second = resolve_output_dir(spark, "job")

    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert find_latest_output(spark, first) is None


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "version-notes.txt").write_text("kept by someone else")
    publish(spark, tmp_path, 1)
    existing_files = set(tmp_path.rglob("*"))

    publish(spark, tmp_path, 2)

    assert count_published_rows(spark, tmp_path) == 2
    assert existing_files < set(tmp_path.rglob("*"))


def test_failed_run_keeps_last_successful_version_current(spark, tmp_path):
    publish(spark, tmp_path, 1)
    with pytest.raises(ZeroDivisionError), publishing(
        spark, "job", str(tmp_path)
    ) as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/numbers")
        raise ZeroDivisionError
    assert count_published_rows(spark, tmp_path) == 1

    publish(spark, tmp_path, 3)

    assert count_published_rows(spark, tmp_path) == 3
