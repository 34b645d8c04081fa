"""Save and load trained models and indexes, so that later jobs can apply them to other corpora.

A model is a single file and an index is a directory, on any file system configured for Spark.
Saving never overwrites either. Pickle is not used, so loading runs no code from the file.
"""

import io
import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from songmart.llm.byte_network import Network
from songmart.llm.centroids import CentroidGraph
from songmart.llm.decision_list import Condition, Rule
from songmart.llm.language import Frequencies, LanguageModel
from songmart.llm.neighbours import VectorIndex
from songmart.llm.quality_rules import QualityRules
from songmart.storage.files import read_bytes, write_bytes


def save_rules(spark: SparkSession, rules: QualityRules, path: str) -> None:
    """Save quality rules as JSON, so that they can be reviewed and edited by hand."""
    write_bytes(spark, path, json.dumps(asdict(rules), indent=2).encode())


def load_rules(spark: SparkSession, path: str) -> QualityRules:
    """Load quality rules written by `save_rules`."""
    config = json.loads(read_bytes(spark, path))
    rule_conditions = (rule["conditions"] for rule in config.pop("learned"))
    learned = (
        Rule(tuple(Condition(**fields) for fields in conditions))
        for conditions in rule_conditions
    )
    return QualityRules(learned=tuple(learned), **config)


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Save the weights of a quality classifier."""
    _write_arrays(spark, path, **network._asdict())


def load_network(spark: SparkSession, path: str) -> Network:
    """Load a quality classifier written by `save_network`."""
    return Network(**_read_arrays(spark, path))


def save_languages(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model. Features contain no line breaks, so they are newline-delimited.

    Rare features are written first, to the directory `<path>.rare`, which must stay with the file.
    """
    arrays = {
        "names": np.array(model.languages, str),
        "lengths": np.array(list(model.levels), int),
    }
    if model.rare is not None:
        model.rare.write.parquet(f"{path}.rare")
        arrays["has_rare"] = np.array(True)
    for length, level in model.levels.items():
        lines = "".join(f"{feature}\n" for feature in level.features.to_pylist())
        fields = vars(level) | {"features": np.frombuffer(lines.encode(), np.uint8)}
        arrays |= {f"{name}{length}": values for name, values in fields.items()}
    _write_arrays(spark, path, **arrays)


def load_languages(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model written by `save_languages`."""
    arrays = _read_arrays(spark, path)

    def load_level(length: int) -> Frequencies:
        features = arrays[f"features{length}"].tobytes().decode().split("\n")[:-1]
        entries = (
            arrays[f"{name}{length}"] for name in ("starts", "languages", "gains")
        )
        return Frequencies(pa.array(features, pa.string()), *entries)

    levels = {length: load_level(length) for length in arrays["lengths"].tolist()}
    rare_features = spark.read.parquet(f"{path}.rare") if "has_rare" in arrays else None
    return LanguageModel(arrays["names"].tolist(), levels, rare_features)


def save_index(spark: SparkSession, index: VectorIndex, index_dir: str) -> None:
    """Save a vector index. The graph is written last, so an incomplete save can't be loaded."""
    index.postings.write.parquet(f"{index_dir}/postings")
    graph = vars(index.graph.value) if index.size else {}
    shape = np.array([index.size, index.dimensions])
    _write_arrays(spark, f"{index_dir}/graph.npz", shape=shape, **graph)


def load_index(spark: SparkSession, index_dir: str) -> VectorIndex:
    """Load a vector index written by `save_index`. Postings are read lazily from Parquet."""
    arrays = _read_arrays(spark, f"{index_dir}/graph.npz")
    size, dimensions = arrays.pop("shape").tolist()
    graph = spark.sparkContext.broadcast(CentroidGraph(**arrays) if size else None)
    return VectorIndex(
        spark.read.parquet(f"{index_dir}/postings"), size, dimensions, graph
    )


def _write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False))
