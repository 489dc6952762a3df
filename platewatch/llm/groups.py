"""Helpers for building near-duplicate groups from links between classes of identical items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from platewatch.algorithms.joins import id_join
from platewatch.sources.scratch import materialize


def materialize_with_node_ids(classes: DataFrame) -> DataFrame:
    """Materialize ``classes`` with a surrogate key, ``node``, as input ids may be null or repeat."""
    return materialize(classes.withColumn("node", monotonically_increasing_id()))


def with_component_id(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each component's minimum ``least_id`` as ``component_id``, dropping unmatched nodes."""
    members = materialize(id_join(classes, components, "node", "inner"))
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return id_join(members, component_ids, "component").drop("component")
