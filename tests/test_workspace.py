"""Tests that cleanup drops intermediate tables after use and leaves all other data intact."""

from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tillroll.workspace import (
    drop_materialised,
    run_with_cleanup,
    materialise,
    get_checkpoint_dir,
    temporary_steps,
)


@pytest.fixture
def new_tables(spark):
    """Return a callable that counts tables added to the checkpoint directory during the test."""
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    return lambda: len(set(checkpoint_dir.iterdir()) - initial_paths)


def test_materialised_result_outlives_inputs_but_not_enclosing_scope(spark, new_tables):
    with temporary_steps():
        even_df = run_with_cleanup(
            lambda: materialise(materialise(spark.range(4)).filter("id % 2 = 0"))
        )
        assert new_tables() == 1 and collect_sorted_rows(even_df) == [(0,), (2,)]
    assert new_tables() == 0


def test_run_with_cleanup_rejects_unmaterialised_result(spark, new_tables):
    with pytest.raises(ValueError, match="must be materialised"):
        run_with_cleanup(lambda: materialise(spark.range(4)).filter("id > 1"))
    assert new_tables() == 0


def test_drop_materialised_keeps_caller_owned_table(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    drop_materialised(external_df)
    assert collect_sorted_rows(external_df) == [(0,), (1,)]
