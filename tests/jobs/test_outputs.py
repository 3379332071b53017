import gzip
from pathlib import Path

import pytest

from tablesmith import cli
from tablesmith.execution import setting
from tablesmith.models.boosting import Boosting
from tablesmith.sources.tables import read_table
from tests.data import assert_rows


def test_failed_write_preserves_previous_version(spark, output):
    output.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped halfway"):
        output.write_table(
            "numbers",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('stopped halfway'), id) AS id"
            ),
        )
    assert_rows(output.read_table("numbers"), [(0,), (1,)])

    output.write_table(
        "numbers", output.read_table("numbers").selectExpr("id + 5 AS id")
    )
    assert_rows(read_table(spark, output.path("numbers")), [(5,), (6,)])


def test_bundle_is_committed_only_after_all_tables_are_written(spark, output):
    with pytest.raises(Exception, match="stopped halfway"):
        output.write_bundle(
            "state",
            {
                "a": spark.range(1),
                "b": spark.range(1).filter("raise_error('stopped halfway') IS NULL"),
            },
        )
    assert Path(output.version("state", 1), "a", "_SUCCESS").exists()
    with pytest.raises(FileNotFoundError, match="No complete 'state'"):
        output.latest("state")


def test_empty_partitioned_table_preserves_columns(spark, output):
    output.write_table(
        "nothing",
        spark.range(0).selectExpr("id", "'train' AS split"),
        partition_by=["split"],
    )
    assert output.read_table("nothing").columns == ["id", "split"]


def test_cli_options_map_to_job_arguments():
    command = "learn stays.csv out --include age gender --settings-rounds 7"
    assert cli.get_job_arguments(cli.build_parser().parse_args(command.split())) == {
        "source": "stays.csv",
        "output": "out",
        "include": ["age", "gender"],
        "exclude": (),
        "unordered": (),
        "roles_from": None,
        "settings": Boosting(rounds=7),
    }


def test_cli_runs_query_and_reports_missing_model(small_data, output, capsys):
    cli.main(["query", "null_pattern_flags", small_data.dir, output.root])
    assert output.read_table("null_pattern_flags").count() == len(small_data.stays)
    with pytest.raises(SystemExit):
        cli.main(
            ["predict-stays", small_data.path("encounters"), output.root, output.root]
        )
    assert "holds no complete saved model" in capsys.readouterr().err


@pytest.mark.parametrize("n_partitions", [3, 20])
def test_partitioned_write_plan_has_no_sort(spark, output, n_partitions):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", f"int(id % {n_partitions}) AS part"
    )
    written_df = output.write_table("numbers", df, ["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows(written_df, [(i, i % n_partitions) for i in range(100)])


def test_config_override_persists_until_last_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = setting(spark, config_key, 4)
    first_context.__enter__()
    with setting(spark, config_key, 4):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "4"
    assert spark.conf.get(config_key, None) is None


def test_compressed_csv_matches_uncompressed_content(spark, output):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "id % 30 / 7 AS scaled", "'a' AS source"
    )
    output.write_csv("plain", df, ["source"])
    output.write_csv("packed", df, ["source"], compression="gzip")
    uncompressed, compressed = (
        next(Path(output.path(name)).rglob("part-*")).read_bytes()
        for name in ("plain", "packed")
    )
    assert (
        uncompressed.startswith(b"id,scaled\n")
        and gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 3
    )
