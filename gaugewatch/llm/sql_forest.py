"""Train a random forest with MLlib and run inference as a native Spark SQL expression."""

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from gaugewatch.llm.corpus import typed_literal
from gaugewatch.runtime import new_run_folder

_TREES_SCHEMA = (
    "array<array<struct<feature:int,threshold:double,low:int,high:int,share:double>>>"
)


class Forest(NamedTuple):
    """Trees stored as JSON-serializable node lists. Both child indices of a leaf point to itself."""

    trees: list[list[dict]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability of a feature array, averaged over all trees."""

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_left = features[node["feature"]] <= node["threshold"]
                return tree[when(is_left, node["low"]).otherwise(node["high"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "share"
            ]

        trees = typed_literal(self.trees, _TREES_SCHEMA)
        total = aggregate(trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree))
        return total / len(self.trees)


def fit_forest(examples: DataFrame, n_trees: int, depth: int, seed: int) -> Forest:
    """Train a forest on ``features`` (array of doubles) and ``label``, which must include 0 and 1."""
    spark = examples.sparkSession
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed)
    model_dir = new_run_folder(spark, "forest")
    classifier.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_dir
    )
    model_data = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    n_negative = col("impurityStats")[0]
    n_positive = col("impurityStats")[1]
    nodes = model_data.orderBy("treeID", "id").select(
        "treeID",
        struct(
            greatest("split.featureIndex", lit(0)).alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            greatest("leftChild", "id").alias("low"),
            greatest("rightChild", "id").alias("high"),
            coalesce(try_divide(n_positive, n_negative + n_positive), lit(0.5)).alias(
                "share"
            ),
        ),
    )
    trees: dict[int, list[dict]] = {}
    for tree_id, node in nodes.collect():
        trees.setdefault(tree_id, []).append(node.asDict())
    return Forest(list(trees.values()), depth)
