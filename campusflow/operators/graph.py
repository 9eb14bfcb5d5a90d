"""Connected components of courses linked through shared students.

Min-label propagation on the bipartite student–course graph: a student takes the
smallest label among its courses, a course the smallest label among its students,
and each course then jumps to its label's own label, which at least halves the
remaining distance per round. Every round is two joins and two grouped minimums,
all distributed. Labels are checkpointed each round (reliably, in the session's
checkpoint folder) so lineage stays one round deep, and the loop ends when a
round changes no label; only that count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import ensure_checkpoint_dir


def _require_checkpoints(df: DataFrame) -> None:
    ensure_checkpoint_dir(df.sparkSession)


def component_labels(
    nodes: DataFrame, edges: DataFrame, node: str, via: str
) -> DataFrame:
    """``(node, component_id)`` with the smallest node id of each component.

    ``nodes`` has one column ``node``; ``edges`` has ``(via, node)`` pairs, and two
    nodes are linked when they share a ``via`` value.
    """
    _require_checkpoints(nodes)
    links = edges.select(via, node).distinct().checkpoint()
    labels = nodes.select(node, F.col(node).alias("label")).checkpoint()
    while True:
        via_label = links.join(labels, node).groupBy(via).agg(F.min("label").alias("vlabel"))
        offered = links.join(via_label, via).groupBy(node).agg(F.min("vlabel").alias("offer"))
        stepped = labels.join(offered, node, "left").select(
            node, F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = stepped.select(F.col(node).alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(parent, "label", "left").select(
            node, F.least("label", F.coalesce("jump", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "before"), node)
            .filter(F.col("label") != F.col("before"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component_id")


def course_components(silver) -> DataFrame:
    """Per silver course, the smallest course_id of its co-enrollment component."""
    courses = silver.courses.select("course_id")
    edges = (
        silver.enrollments.select("student_id", "course_id").distinct()
        .join(silver.students.select("student_id"), "student_id", "left_semi")
        .join(courses, "course_id", "left_semi")
    )
    return component_labels(courses, edges, node="course_id", via="student_id")
