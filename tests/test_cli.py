"""Test the CLI end to end, from CSV input to predictions."""

import json

import pytest

from foldwright import PreprocessorModel
from foldwright.cli import main


@pytest.fixture
def orders(tmp_path):
    lines = [
        f"{n},{'NA' if n == 5 else n % 40},{'ab'[n % 2]},{'yes' if n % 40 > 20 else 'no'}"
        for n in range(120)
    ]
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(["id,amount,shop,target", *lines]))
    return [str(path), "--key", "id", "--artifact-dir", str(tmp_path / "artifacts")]


def test_train_and_score(spark, orders, tmp_path, capsys):
    main(
        [
            "train",
            *orders,
            "--candidates",
            "logistic_regression",
            "--search",
            "random",
            "--trials",
            "3",
        ]
    )
    assert "Best model: logistic_regression" in capsys.readouterr().out
    main(["score", *orders, "--output", str(tmp_path / "scored")])
    assert (
        spark.read.parquet(str(tmp_path / "scored"))
        .filter("prediction = target")
        .count()
        > 110
    )


@pytest.mark.usefixtures("spark")
def test_profile_and_preprocess(orders, tmp_path):
    main(["profile", *orders, "--sample", "0.5"])
    main(["preprocess", *orders, "--task", "classification"])
    artifacts = tmp_path / "artifacts"
    assert (
        json.loads((artifacts / "profile" / "shape.json").read_text())["n_rows"] == 60
    )
    assert json.loads((artifacts / "classes.json").read_text()) == ["no", "yes"]
    assert PreprocessorModel.load(str(artifacts / "preprocessor")).feature_names == [
        "amount",
        "shop_b",
    ]


def test_unknown_task_exits_with_usage_error(orders):
    with pytest.raises(SystemExit):
        main(["train", *orders, "--task", "ranking"])
