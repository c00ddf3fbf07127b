"""Model persistence in a Parquet table with one row per model. Ensembles reference their members by name.

Linear and tree models are stored as numeric parameters. Other MLlib models are saved in MLlib format in the same
directory. Any other predictor is pickled, and loading it is opt-in because unpickling can execute arbitrary code.
"""

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.model import Model
from panelcast.models.predictors import LEAF, Blend, Linear, BlendMember, Trees
from panelcast.runtime import create_small_df
from panelcast.sources.files import replacing
from panelcast.sources.releases import ReleaseStore

NODES_TYPE = (
    "ARRAY<STRUCT<tree_no: INT, node_no: INT, feature: STRING, threshold: DOUBLE, left_no: INT, right_no: INT,"
    " leaf_value: DOUBLE, cover: BIGINT>>"
)
MEMBERS_TYPE = "ARRAY<STRUCT<model_name: STRING, weight: DOUBLE>>"
MODEL_SCHEMA = f"""
    model_name STRING, is_bundle BOOLEAN, model_type STRING, eval_metric STRING, features ARRAY<STRING>,
    lags ARRAY<INT>, target_transform STRING, fill_values ARRAY<DOUBLE>, intercept DOUBLE,
    coefficients ARRAY<DOUBLE>, nodes {NODES_TYPE}, members {MEMBERS_TYPE}, metrics MAP<STRING, DOUBLE>,
    pickled BINARY, feature_definitions STRING, settings STRING
"""

# Loaded models are sent to every task, so their count and size are limited.
MAX_MODELS = 256
MAX_NODES = 1_000_000

# Subdirectory of each registry release that holds the deployed model.
LIVE_MODEL = "model"

_MLLIB_FOLDER = "_mllib"

Record = Mapping[str, Any]


def build_trees_from_nodes(
    nodes: Iterable[Record], features: Sequence[str], averaged: bool, intercept: float
) -> Trees:
    """Build a ``Trees`` predictor from node records. Node 0 is the root of each tree."""
    nodes = sorted(nodes, key=lambda node: (node["tree_no"], node["node_no"]))
    node_index = {(node["tree_no"], node["node_no"]): i for i, node in enumerate(nodes)}

    def get_child_indices(side: str) -> np.ndarray:
        return np.array(
            [
                node_index.get((node["tree_no"], node[side]), i)
                for i, node in enumerate(nodes)
            ]
        )

    def get_field_values(field: str) -> np.ndarray:
        return np.array([node[field] or 0 for node in nodes], dtype=float)

    feature = np.array(
        [
            LEAF if node["feature"] is None else features.index(node["feature"])
            for node in nodes
        ]
    )
    left = get_child_indices("left_no")
    right = get_child_indices("right_no")
    roots = np.array([i for (_, node_no), i in node_index.items() if node_no == 0])
    depth, level_nodes = 0, roots
    while len(split_nodes := level_nodes[feature[level_nodes] != LEAF]):
        depth = depth + 1
        level_nodes = np.concatenate([left[split_nodes], right[split_nodes]])
    threshold = get_field_values("threshold")
    value = get_field_values("leaf_value")
    cover = get_field_values("cover")
    return Trees(
        averaged, intercept, depth, roots, feature, threshold, left, right, value, cover
    )


def _serialize_trees(trees: Trees, features: Sequence[str]) -> Iterator[Record]:
    roots = trees.roots.tolist()
    for tree_no, (root, end) in enumerate(zip(roots, [*roots[1:], len(trees.feature)])):
        for i in range(root, end):
            node = {
                "tree_no": tree_no,
                "node_no": i - root,
                "cover": round(trees.cover[i]),
            }
            if trees.feature[i] == LEAF:
                yield node | {"leaf_value": trees.value[i]}
            else:
                split = {
                    "feature": features[trees.feature[i]],
                    "threshold": trees.threshold[i],
                }
                yield node | split | {
                    "left_no": trees.left[i] - root,
                    "right_no": trees.right[i] - root,
                }


def _serialize_predictor(
    name: str, predictor: Any, model: Model, path: str
) -> Iterator[Record]:
    """Yield the table records for a predictor of ``model``. As a side effect, MLlib models are saved under ``path``."""
    record = {
        "model_name": name,
        "is_bundle": model.is_bundle,
        "eval_metric": model.eval_metric,
        "features": model.features,
        "lags": model.lags,
        "target_transform": model.target_transform,
        "fill_values": model.fill_values,
        "intercept": 0.0,
        "coefficients": [],
        "nodes": [],
        "members": [],
        "metrics": (
            list(model.metrics.items())
            if model.metrics and name == model.name
            else None
        ),
        "feature_definitions": model.feature_definitions,
        "settings": model.settings,
    }
    if isinstance(predictor, Linear):
        record |= {
            "model_type": "linear",
            "intercept": predictor.intercept,
            "coefficients": predictor.coefficients,
        }
    elif isinstance(predictor, Trees):
        record |= {
            "model_type": "forest" if predictor.averaged else "boosted",
            "intercept": predictor.intercept,
        }
        record["nodes"] = list(_serialize_trees(predictor, model.features))
    elif isinstance(predictor, Blend):
        record["model_type"] = "ensemble"
        for member in predictor.members:
            record["members"].append(
                {"model_name": f"{name}/{member.name}", "weight": member.weight}
            )
            yield from _serialize_predictor(
                f"{name}/{member.name}", member.predictor, model, path
            )
    elif isinstance(predictor, Transformer):
        record["model_type"] = "mllib"
        PipelineModel([predictor]).save(f"{path}/{_MLLIB_FOLDER}/{name}")
    else:
        record |= {"model_type": "pickled", "pickled": cloudpickle.dumps(predictor)}
    yield record


def save_models(spark: SparkSession, models: Iterable[Model], path: str) -> None:
    """Save models to one directory, replacing any previously saved there."""
    with replacing(spark, path) as staging_path:
        records = [
            record
            for model in models
            for record in _serialize_predictor(
                model.name, model.predictor, model, staging_path
            )
        ]
        create_small_df(spark, records, MODEL_SCHEMA).coalesce(1).write.parquet(
            staging_path, mode="append"
        )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a single model to its own directory."""
    save_models(spark, [model], path)


def _fetch_model_records(
    models_df: DataFrame, names: Iterable[str] | None
) -> dict[str, Record]:
    if names is not None:
        models_df = models_df.where(F.col("model_name").isin(*names))
    error_message_expr = f"concat('Model ', model_name, ' has over {MAX_NODES} nodes')"
    validated_df = models_df.where(
        f"assert_true(size(nodes) <= {MAX_NODES}, {error_message_expr}) IS NULL"
    )
    records = validated_df.limit(MAX_MODELS + 1).toArrow().to_pylist()
    if len(records) > MAX_MODELS:
        raise ValueError(
            f"Over {MAX_MODELS} models cannot be loaded at once; name the ones needed"
        )
    return {record["model_name"]: record for record in records}


def _member_names(records: Mapping[str, Record]) -> set[str]:
    return {
        member["model_name"]
        for record in records.values()
        for member in record["members"]
    }


def _standalone_names(records: Mapping[str, Record]) -> list[str]:
    """Return all model names, excluding members that were saved only as ``<ensemble>/<member>``."""
    members = _member_names(records)
    return sorted(
        name
        for name in records
        if not (name in members and name.rpartition("/")[0] in records)
    )


def load_models(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    allow_pickle: bool = False,
) -> dict[str, Model]:
    """Load the named models (all by default), keyed by name. A registry path resolves to its live model."""
    if not (registry := ReleaseStore(spark, path)).is_empty():
        path = f"{registry.get().path}/{LIVE_MODEL}"
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(path)
    records = _fetch_model_records(models_df, names)
    while missing_names := (set(names or ()) | _member_names(records)) - records.keys():
        fetched_records = _fetch_model_records(models_df, missing_names)
        if not fetched_records:
            raise KeyError(f"{path} has no model {', '.join(sorted(missing_names))}")
        records |= fetched_records

    def deserialize_predictor(name: str, features: Sequence[str]) -> Any:
        """Rebuild a predictor. Ensemble members use the ensemble's inputs, so ``features`` is passed through."""
        record = records[name]
        model_type = records[name]["model_type"]
        if model_type == "linear":
            coefficients = [0.0] * len(features)
            for feature, coefficient in zip(
                record["features"], record["coefficients"], strict=True
            ):
                coefficients[features.index(feature)] += coefficient
            return Linear(record["intercept"], tuple(coefficients))
        if model_type == "forest":
            return build_trees_from_nodes(
                record["nodes"], features, averaged=True, intercept=0.0
            )
        if model_type == "boosted":
            return build_trees_from_nodes(
                record["nodes"], features, averaged=False, intercept=record["intercept"]
            )
        if model_type == "ensemble":
            return Blend(
                tuple(
                    deserialize_member(name, features, **member)
                    for member in record["members"]
                )
            )
        if model_type == "mllib":
            return PipelineModel.load(f"{path}/{_MLLIB_FOLDER}/{name}").stages[0]
        if model_type != "pickled":
            raise ValueError(f"Model {name} has the unknown type {model_type!r}")
        if not allow_pickle:
            raise ValueError(
                f"Model {name} is pickled; pass allow_pickle=True if you trust {path}"
            )
        return pickle.loads(record["pickled"])

    def deserialize_member(
        ensemble_name: str, features: Sequence[str], model_name: str, weight: float
    ) -> BlendMember:
        return BlendMember(
            model_name.removeprefix(f"{ensemble_name}/"),
            weight,
            deserialize_predictor(model_name, features),
        )

    def deserialize_model(record: Record) -> Model:
        return Model(
            name=record["model_name"],
            predictor=deserialize_predictor(record["model_name"], record["features"]),
            features=tuple(record["features"]),
            fill_values=tuple(record["fill_values"]),
            lags=None if record["lags"] is None else tuple(record["lags"]),
            target_transform=record["target_transform"],
            is_bundle=record["is_bundle"],
            eval_metric=record["eval_metric"],
            metrics=None if record["metrics"] is None else dict(record["metrics"]),
            feature_definitions=record["feature_definitions"],
            settings=record["settings"],
        )

    return {
        name: deserialize_model(records[name])
        for name in names or _standalone_names(records)
    }


def load_model(
    spark: SparkSession, path: str, name: str | None = None, allow_pickle: bool = False
) -> Model:
    """Load a single model. ``name`` is required only if the table contains more than one."""
    models = load_models(spark, path, None if name is None else [name], allow_pickle)
    if len(models) != 1:
        raise ValueError(
            f"{path} holds {len(models)} models; name one of them: {', '.join(models)}"
        )
    return next(iter(models.values()))
