"""Represent a forest of any size as a table of splits and leaves, for querying, persistence and later scoring."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.batches import (
    as_matrix,
    as_single_row_batch,
    as_vectors,
    iter_rows,
)
from statloom.operators.forest_growth import GROVES, Forests, Thresholds
from statloom.operators.forest_votes import Arrival, route_rows
from statloom.operators.forests import Forest
from statloom.operators.tiles import Batches
from statloom.operators.trees import BINS, LEAF, ForestSettings, Grove, Planting
from statloom.sources.outputs import Outputs
from statloom.workspace import collect_at_most, create_local_df

_NODE_POSITION_KEYS = ["grove", "lot", "place"]
_NODES_SCHEMA = """grove bigint, lot bigint, place bigint, tree int, node_id bigint, depth int, feature int, threshold double,
    to_lot int, to_place int, left_id bigint, gain double, class_rows array<bigint>"""


def _unpack_nodes(groves: Batches) -> Batches:
    for row in iter_rows(groves):
        grove = Grove.unpack(row["nodes"].as_buffer())
        positions = np.arange(len(grove))
        columns = {
            name: np.full(len(grove), row[name].as_py()) for name in ("grove", "lot")
        } | {"place": positions}
        columns |= {
            name: getattr(grove, name)
            for name in ("tree", "node_id", "depth", "feature", "threshold")
        }
        columns |= {
            "to_lot": grove.lot,
            "to_place": grove.entry,
            "left_id": grove.left_ids(positions),
        }
        columns |= {
            "gain": grove.gains(),
            "class_rows": as_vectors(grove.counts.astype(np.int64)),
        }
        yield pa.record_batch(columns)


def _pack_nodes(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    names = "tree", "node_id", "depth", "feature", "threshold", "to_lot", "to_place"
    grove = Grove(
        *(nodes[name].to_numpy() for name in names), as_matrix(nodes["class_rows"])
    )
    return pa.table(
        as_single_row_batch(
            forest=0,
            grove=nodes["grove"][0].as_py(),
            lot=nodes["lot"][0].as_py(),
            nodes=grove.pack(),
        )
    )


def _describe_nodes(forest: Forest, groves: DataFrame) -> DataFrame:
    feature = F.get(F.lit(list(forest.features)), "feature")
    majority_index = F.array_position("class_rows", F.array_max("class_rows")).cast(
        "int"
    )
    return groves.mapInArrow(_unpack_nodes, _NODES_SCHEMA).select(
        (F.col("tree") + 1).alias("tree_no"),
        "node_id",
        "depth",
        feature.isNull().alias("is_leaf"),
        feature.alias("feature"),
        F.when(feature.isNotNull(), F.col("threshold")).alias("threshold"),
        F.when(feature.isNotNull(), F.col("left_id")).alias("left_id"),
        F.when(feature.isNotNull(), F.col("left_id") + 1).alias("right_id"),
        F.try_element_at(F.lit(list(forest.classes)), majority_index)
        .cast(forest.class_type)
        .alias("prediction"),
        "class_rows",
        "gain",
        *_NODE_POSITION_KEYS,
        "to_lot",
        "to_place",
    )


def _nodes_and_links(forest: Forest) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and links. Links are copies of subtree roots that point from the top levels to their `lot`."""
    groves = forest.grown.groves
    top_levels = groves.filter((F.col("lot") == 0) & F.lit(forest.grown.most_lots > 0))
    nodes = (
        _describe_nodes(forest, groves).filter("to_lot = 0").drop("to_lot", "to_place")
    )
    return nodes, _describe_nodes(forest, top_levels).filter("to_lot > 0")


def _count_node_visits(
    forest: int, rows: pa.RecordBatch, pattern: np.ndarray, arrivals: Iterator[Arrival]
) -> Batches:
    """Count the rows that end at or pass through each node."""
    pattern_counts = np.bincount(pattern)
    for grove_id, lot_id, grove, end_nodes, patterns in arrivals:
        weights = np.concatenate(
            [pattern_counts[pattern_ids] for pattern_ids in patterns]
        )
        visits = np.bincount(np.concatenate(end_nodes), weights, len(grove)).astype(
            np.int64
        )
        splits = grove.splits
        child_visits = visits[grove.n_entries :].reshape(-1, 2)
        for depth in np.unique(grove.depth[splits])[::-1]:
            depth_mask = grove.depth[splits] == depth
            visits[splits[depth_mask]] = child_visits[depth_mask].sum(axis=1)
        positions = np.flatnonzero(visits)
        columns = (
            np.full(len(positions), grove_id),
            np.full(len(positions), lot_id),
            positions,
            visits[positions],
        )
        yield pa.record_batch(list(columns), names=[*_NODE_POSITION_KEYS, "reached"])


def node_table(forest: Forest, rows: DataFrame | None = None) -> DataFrame:
    """Return one row per `tree_no` and `node_id`. If `rows` is given, `reached` counts the rows that visit each node.

    The root is node 1. A split routes rows with `feature` <= `threshold` to `left_id` and the rest to `right_id`. Down
    to depth 61, these are 2i and 2i + 1 for node i. `class_rows` holds the node's training row counts in class order,
    and `gain` is its impurity decrease. `grove`, `lot` and `place` identify where the node is stored.
    """
    nodes, _ = _nodes_and_links(forest)
    if rows is None:
        return nodes
    scoring_df = forest.voters(rows)
    schema = "grove bigint, lot bigint, place bigint, reached bigint"
    partial_counts = route_rows(
        forest.grown,
        scoring_df,
        scoring_df.count(),
        F.col("_number"),
        _count_node_visits,
        schema,
    )
    visits = partial_counts.groupBy(*_NODE_POSITION_KEYS).agg(
        F.sum("reached").alias("reached")
    )
    return nodes.join(visits, _NODE_POSITION_KEYS, "left").select(
        *nodes.columns, F.coalesce("reached", F.lit(0)).alias("reached")
    )


def save_forest(forest: Forest, folder: str) -> DataFrame:
    """Publish the `nodes` and `links` tables, then a `forest` metadata row that references them. Return the nodes."""
    trained = forest.grown
    spark = forest.grown.groves.sparkSession
    outputs = Outputs(spark, folder)
    saved = outputs.publish_all(dict(zip(("nodes", "links"), _nodes_and_links(forest))))
    metadata = {
        "tables": [
            outputs.path(name).removeprefix(folder.rstrip("/")) for name in saved
        ],
        "planting": asdict(forest.planting),
        "layout": {
            field.name: getattr(trained, field.name) for field in fields(trained)[3:]
        },
        "constant_features": forest.constant_features,
    }
    schema = f"classes array<{forest.class_type}>, about string"
    outputs.publish(
        "forest",
        create_local_df(spark, [(list(forest.classes), json.dumps(metadata))], schema),
    )
    return saved["nodes"]


def _collect_thresholds(nodes: DataFrame, features: list[str]) -> Thresholds:
    """Collect the sorted, distinct split thresholds for each feature."""
    splits = nodes.filter("not is_leaf").select("feature", "threshold").distinct()
    thresholds = collect_at_most(splits, BINS * len(features), "thresholds")
    return {
        name: np.sort([value for feature, value in thresholds if feature == name])
        for name in features
    }


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load the latest fully saved forest from `folder`. Scoring reads from its saved node table."""
    header = Outputs(spark, folder).read("forest")
    classes, metadata = header.first()
    metadata, class_type = (
        json.loads(metadata),
        header.schema["classes"].dataType.elementType.simpleString(),
    )
    settings = ForestSettings(**metadata["planting"]["settings"])
    features = metadata["planting"]["features"]
    nodes, links = (
        spark.read.parquet(folder.rstrip("/") + table) for table in metadata["tables"]
    )
    feature_index = F.array_position(F.lit(features), F.col("feature")).cast("int") - 1
    encoded = links.unionByName(nodes, True).withColumns(
        {"tree": F.col("tree_no") - 1, "feature": feature_index}
    )
    filled = encoded.fillna(
        {"feature": LEAF, "threshold": 0.0, "to_lot": 0, "to_place": 0}
    )
    groves = filled.groupBy("grove", "lot").applyInArrow(_pack_nodes, GROVES)
    training_spec = Planting(
        settings, tuple(features), seed=metadata["planting"]["seed"]
    )
    trained = Forests(
        groves,
        (training_spec,),
        _collect_thresholds(nodes, features),
        **metadata["layout"],
    )
    return Forest(
        trained, tuple(classes), class_type, tuple(metadata["constant_features"])
    )
