import numpy as np
import pytest
from tablesmith.models.settings import Boosting
from tablesmith.plans import explore, features, prepare, score
from tablesmith.sources.fitted_state import load_encoder
from tablesmith.sources.tables import read_csv, read_malformed_csv_records
from tablesmith.stays import (
    HOSPITAL,
    KEY,
    MODEL_FEATURES,
    TARGET,
    PRIOR_RISK,
    PRIOR_RISKS,
)
from tests.data import assert_rows, to_sorted_pandas, collect_tuples
from tests.jobs.files import read_csv_rows, read_json_rows, write_landing_files
from tests.plain import tables

FAST_SETTINGS = Boosting(rounds=2)
INPUT_COLUMNS = [KEY, HOSPITAL, TARGET, "gender", PRIOR_RISK, *MODEL_FEATURES]


@pytest.fixture
def narrow(spark, small_data, output) -> str:
    """Write the stays table with only ``INPUT_COLUMNS`` and return its path."""
    output.write_table(
        "raw", spark.read.parquet(small_data.path("encounters")).select(INPUT_COLUMNS)
    )
    return output.path("raw")


def test_stages_run_from_previous_output_and_scaling_is_reversible(
    spark, small_data, narrow, output
):
    prepare.type_stays(spark, narrow, output.root)
    splits = to_sorted_pandas(
        prepare.split_stays(spark, output.path("typed"), output.root), KEY
    )
    prepare.fit_encoder(spark, output.path("split"), output.root)
    encoded = to_sorted_pandas(
        prepare.encode_stays(spark, output.path("split"), output.root, output.root), KEY
    )
    restored = to_sorted_pandas(
        prepare.restore_units(spark, output.path("encoded"), output.root, output.root),
        KEY,
    )

    training = splits[splits["split"] == "train"]
    assert set(splits) == {*INPUT_COLUMNS, "split"}
    assert read_json_rows(output, "split_report")[0]["dropped_rows"] == len(
        small_data.stays
    ) - len(splits)
    np.testing.assert_allclose(
        encoded["age"], tables.standardize(training, splits, ["age"])["age"], atol=1e-12
    )
    np.testing.assert_allclose(
        restored["age"], splits["age"].fillna(training["age"].mean())
    )


def test_encoding_allows_missing_columns_and_rejects_unfitted_columns(
    spark, narrow, tmp_path, output
):
    batch_dir = write_landing_files(
        tmp_path / "batches",
        {"some.csv": f"{KEY},gender\n1,X\n", "more.csv": f"{KEY},weight\n1,80\n"},
    )
    with pytest.raises(FileNotFoundError, match="No complete 'encoder'"):
        prepare.encode_stays(spark, f"{batch_dir}/some.csv", output.root, output.root)
    encoder = prepare.fit_encoder(spark, narrow, output.root)
    encoded_df = prepare.encode_stays(
        spark, f"{batch_dir}/some.csv", output.root, output.root
    )
    assert collect_tuples(encoded_df.select("gender")) == [
        (encoder.vocabularies.unknown_codes["gender"],)
    ]
    with pytest.raises(ValueError, match="nothing for: weight"):
        prepare.encode_stays(spark, f"{batch_dir}/more.csv", output.root, output.root)


def test_samples_are_written_with_all_columns(spark, narrow, output):
    flagged_df = prepare.draw_samples(spark, narrow, output.root, size=5)
    for sample in ("overall_sample", "hospital_sample"):
        assert output.read_table(sample).columns == INPUT_COLUMNS
        assert_rows(
            output.read_table(sample).select(KEY),
            collect_tuples(flagged_df.where(f"in_{sample}").select(KEY)),
        )


def test_feature_options_add_crosses_and_drop_prior_risks(spark, small_data, output):
    sources = small_data.path("encounters"), small_data.path("unlabeled_encounters")
    features.build_features(
        spark, *sources, output.root, add_crosses=True, drop_prior_risks=True
    )
    row = read_csv_rows(output, "features", "source=unlabeled_encounters")[0]
    assert (
        row["paired_ethnicity_gender"].isdigit()
        and row["age_na"].isdigit()
        and not set(PRIOR_RISKS) & set(row)
    )
    assert set(load_encoder(output).roles.by_column) == set(row)


def test_exploration_report_skips_missing_columns(spark, small_data, narrow, output):
    explore.explore(spark, narrow, small_data.path("column_dictionary"), output.root)
    curves = output.read_table("curves").collect()
    assert "age" in {curve.column_name for curve in curves} and {
        len(curve.heights) for curve in curves
    } == {500}
    assert {"variable_name": "weight"} in read_csv_rows(output, "absent_variables")
    assert output.read_table("completeness").count() == len(INPUT_COLUMNS)
    assert output.read_table("presence").count() == len(small_data.stays)
    assert not output.read_table("gap_correlations").isEmpty()


def get_tree_depth(nodes, node_index: int = 0) -> int:
    node = nodes[node_index]
    return (
        0
        if node.feature is None
        else 1
        + max(
            get_tree_depth(nodes, node.left_child),
            get_tree_depth(nodes, node.right_child),
        )
    )


@pytest.mark.parametrize("note", ['a 3" nail', "two\nlines"])
def test_read_csv_drops_malformed_records_and_partitions_multiline_input(
    spark, tmp_path, note
):
    csv_field = f'"{note}"' if "\n" in note else note
    path = (
        write_landing_files(
            tmp_path,
            {
                "a.csv": f"id,note\n1,{csv_field}\n2\n3,x,y\n"
                + f"4,{'z' * 5000}\n" * 2000
            },
        )
        + "/a.csv"
    )
    df = read_csv(spark, path)
    assert df.count() == 2001 and collect_tuples(df.where("id != '4'")) == [("1", note)]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_rows(read_malformed_csv_records(spark, path), [("2",), ("3,x,y",)])
