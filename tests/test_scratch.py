from __future__ import annotations

import pytest

from skyledger.cli import main
from skyledger.operators.components import with_components
from skyledger.session import ScratchScope, materialize, run_together


def test_scope_cleans_up_only_its_own_results_across_threads(spark, scratch_results):
    existing_df = materialize(spark.range(2))
    with ScratchScope():
        run_together(
            spark, lambda: materialize(existing_df), lambda: materialize(spark.range(3))
        )
        assert scratch_results() == 3
    assert scratch_results() == 1 and existing_df.count() == 2


def test_keep_latest_transfers_result_to_parent_scope(spark, scratch_results):
    with ScratchScope():
        with ScratchScope(keep_latest=True):
            retained_df = materialize(materialize(spark.range(4)).filter("id > 0"))
        assert scratch_results() == 1 and retained_df.count() == 3
    assert scratch_results() == 0


def test_scope_cleans_up_all_results_on_failure(spark, scratch_results):
    with pytest.raises(OSError, match="simulated stop"), ScratchScope(keep_latest=True):
        materialize(spark.range(1))
        raise OSError("simulated stop")
    assert scratch_results() == 0


def test_connected_components_retains_only_final_iteration(spark, scratch_results):
    components_df = with_components(
        spark.range(9), "id", spark.range(8).selectExpr("id", "id + 1 AS next")
    )
    assert scratch_results() == 1
    assert {(row.component, row.component_size) for row in components_df.collect()} == {
        (0, 9)
    }


def test_cli_frees_scratch_space_after_saving_result(
    spark, scratch_results, sample_dir, output_dir
):
    main(["city_climate_comparison", "--data-dir", sample_dir, "--save", output_dir])
    assert scratch_results() == 0 and spark.read.parquet(output_dir).count() > 0
