"""Extract node records from fitted MLlib tree ensembles."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from panelcast.runtime import new_scratch_path

# Read schema for the required subset of MLlib's persisted tree format.
_NODE = """STRUCT<id: INT, prediction: DOUBLE, rawCount: BIGINT, leftChild: INT, rightChild: INT,
    split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"""


def extract_nodes(
    spark: SparkSession, ensemble: MLWritable, feature_names: Sequence[Any]
) -> list[dict[str, Any]]:
    """Return the node records of a forest or boosted model, with leaf values scaled by tree weight."""
    # Explanations need per-node training row counts, which MLlib only exposes in the saved model.
    path = new_scratch_path(spark, "trees")
    tree_weights = ensemble.treeWeights
    ensemble.save(path)
    nodes_df = (
        spark.read.schema(f"treeID INT, nodeData {_NODE}")
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    # A bootstrap sample of a tiny dataset can be empty, so skip trees trained on no rows.
    nodes = nodes_df.where("rawCount > 0").toArrow().to_pylist()
    return [
        _node_record(node, feature_names, tree_weights[node["treeID"]])
        for node in nodes
    ]


def _node_record(
    node: Mapping[str, Any], feature_names: Sequence[Any], tree_weight: float
) -> dict[str, Any]:
    is_leaf = node["leftChild"] < 0
    return {
        "tree_no": node["treeID"],
        "node_no": node["id"],
        "feature": None if is_leaf else feature_names[node["split"]["featureIndex"]],
        "threshold": None if is_leaf else node["split"]["leftCategoriesOrThreshold"][0],
        "left_no": node["leftChild"],
        "right_no": node["rightChild"],
        "leaf_value": tree_weight * node["prediction"] if is_leaf else None,
        "cover": node["rawCount"],
    }
