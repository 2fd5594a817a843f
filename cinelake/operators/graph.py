"""Connected clusters of people who worked on the same movies.

People and movies form a bipartite graph (a credit links a name to a movie), so
a movie with many names adds one edge per name instead of a clique of pairs.
Labels start as the names themselves and shrink to the smallest name reachable:
each round takes, per movie, the smallest label of its people, gives every person
the smallest label of their movies, and then lets each person adopt the label of
their label (pointer jumping), which halves long chains every round.  Each round
is checkpointed to cut the lineage; the loop stops when no label changes.  Labels are
merged by shuffles: broadcasts would bring them to the driver several times a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpoint_dir


def connected_components(memberships: DataFrame) -> DataFrame:
    """Per member: the smallest member of its component and the component's size.

    ``memberships`` holds (name, item_id) links; two names are connected when they
    share an item, directly or through other names.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    links = memberships.select("name", "item_id").distinct().checkpoint(eager=True)
    labels = links.select("name").distinct().withColumn("label", F.col("name")).checkpoint(eager=True)
    changed = 1
    while changed:
        per_movie = links.join(labels.hint("merge"), "name").groupBy("item_id").agg(F.min("label").alias("m"))
        offered = links.join(per_movie.hint("merge"), "item_id").groupBy("name").agg(F.min("m").alias("m"))
        lowered = labels.join(offered.hint("merge"), "name", "left").select(
            "name", F.least("label", F.coalesce("m", "label")).alias("label")
        )
        target = lowered.select(F.col("name").alias("label"), F.col("label").alias("onward"))
        jumped = lowered.join(target.hint("merge"), "label", "left").select(
            "name", F.least("label", F.coalesce("onward", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "before").hint("merge"), "name").filter(
            F.col("label") != F.col("before")
        ).limit(1).count()
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "name", F.col("label").alias("component"), "component_size"
    )
