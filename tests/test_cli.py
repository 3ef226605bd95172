"""Tests for the CLI and the job catalog."""

import re
from pathlib import Path

import pytest

from tests.support import run_reference_sql
from tillwatch.catalog import jobs
from tillwatch.cli import main
from tillwatch.sources.scratch import get_scratch_dir


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(jobs())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### `(\w+)`$", guide, re.MULTILINE)) == sorted(jobs())


def test_train_uses_given_hyperparameters(spark, shop, lake):
    train_args = [
        "model_type=logistic_regression",
        "feature_set=solo_regla",
        "--sweep",
        "C=0.5,2",
    ]
    main(["train", *train_args, "--data", shop, "--lake", lake.root.path])
    logged_params_df = lake.table("ml_runs").read().select("params.C").dropna()
    assert sorted(logged_params_df.collect()) == [("0.5",), ("2",)]


def test_stored_tables_can_be_queried_with_sql(shop, shop_lake, capsys):
    main(
        [
            "sql",
            "SELECT count(*) AS n FROM silver_products",
            "--lake",
            shop_lake.root.path,
        ]
    )
    assert (
        f"{len(run_reference_sql('silver_products', shop))}|" in capsys.readouterr().out
    )


def test_history_shows_versions_and_their_rows(spark, lake, capsys):
    lake.table("numbers").replace(spark.range(111, 112))
    lake.table("numbers").append(spark.range(222, 223))
    main(["history", "numbers", "--lake", lake.root.path])
    assert "append" in capsys.readouterr().out
    main(["history", "numbers", "--lake", lake.root.path, "--version", "0"])
    output = capsys.readouterr().out
    assert "111" in output and "222" not in output


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["medallion", "--batch", "batch_002", "--run-id", "1"],
            "Missing landing folders",
        ),
        (["payments"], "Missing tables: silver_customers, silver_products"),
        (["customers"], "Missing tables: kv_customer_profiles"),
        (
            ["neighbours", "7"],
            "Missing tables: customer_vectors, customer_vector_index",
        ),
        (
            ["train", "--data", ".", "threshold=0.3"],
            "needs a model_type and a feature_set",
        ),
        (["history", "absent"], "Missing tables: absent"),
        (
            ["run", "silver_products", "--data", ".", "--set", "size=1"],
            "has no setting size",
        ),
    ],
)
def test_failures_exit_with_error_message(lake, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--lake", lake.root.path])
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
