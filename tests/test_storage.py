"""Tests for JSON file I/O, the shared storage directory, and pipeline stage persistence."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml import Pipeline, PipelineModel

from foldwright import FittedPipeline, Preprocessor, PreprocessorModel, storage
from tests.support import frame, collect_sorted_rows


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = storage.write_json(spark, str(tmp_path / "new" / "a.json"), {"é": 1})
    with pytest.raises(FileExistsError):
        storage.write_json(spark, path, {})
    assert storage.read_json(spark, path) == {"é": 1}


def _mock_spark_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert storage.new_folder_path(
        _mock_spark_session({"spark.checkpoint.dir": "hdfs://shared"}), "x"
    ).startswith("hdfs://shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(_mock_spark_session({}))


def test_stages_work_inside_a_spark_ml_pipeline(spark, tmp_path):
    df = frame(spark, "x double", [(1.0,), (3.0,), (None,)])
    fitted = Pipeline(stages=[Preprocessor({"numeric": ["x"]})]).fit(df)
    fitted.save(str(tmp_path / "model"))
    assert collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df)
    ) == collect_sorted_rows(fitted.transform(df))


def test_load_rejects_missing_path_and_wrong_stage_type(spark, tmp_path):
    path = str(tmp_path / "stage")
    with pytest.raises(FileNotFoundError):
        PreprocessorModel.load(path)
    Preprocessor({}).save(path)
    with pytest.raises(ValueError, match="not a FittedPipeline"):
        FittedPipeline.load(path)


def test_load_rejects_classes_outside_the_library(spark, tmp_path):
    # Simulate a tampered artifact.
    metadata_path = Path(tmp_path, "metadata", "part-00000")
    metadata_path.parent.mkdir()
    metadata_path.write_text(json.dumps({"class": "pathlib.Path", "entries": {}}))
    with pytest.raises(ValueError, match="not a class that this library saves"):
        PreprocessorModel.load(str(tmp_path))
