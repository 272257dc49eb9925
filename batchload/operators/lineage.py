"""Compute the reload order of jobs from their upstream dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.storage import checkpoint, attach_observation


def compute_reload_order(jobs: DataFrame) -> DataFrame:
    """Find each job's ``root_job_id`` and ``depth`` by following ``upstream_job_id``.

    A root has no known upstream job. A job in or downstream of a cycle is ``blocked``, and its
    root and depth are null.

    Uses pointer jumping: each iteration replaces a job's ancestor pointer with that ancestor's own,
    doubling the distance covered, so a chain of a million jobs takes twenty joins. If an iteration
    resolves no job to a root, no later one can, and the remaining jobs are blocked.
    """
    parents_df = jobs.selectExpr("job_id AS upstream_job_id", "job_id AS parent")
    edges_df = jobs.join(parents_df, "upstream_job_id", "left").selectExpr(
        "job_id",
        "coalesce(parent, job_id) AS ancestor",
        "IF(parent IS NULL, 0L, 1L) AS distance",
        "parent IS NULL AS rooted",
    )
    current_df, resolved_count, unresolved_count = _checkpoint_and_count(edges_df)
    resolved_df = current_df.filter("rooted")
    while resolved_count and unresolved_count:
        unresolved_df = current_df.filter("NOT rooted")
        ancestors_df = resolved_df.unionByName(unresolved_df).toDF(
            "ancestor", "next", "further", "arrives"
        )
        next_df = unresolved_df.join(ancestors_df, "ancestor", "left").selectExpr(
            "job_id",
            "next AS ancestor",
            "distance + further AS distance",
            "arrives AS rooted",
        )
        current_df, resolved_count, unresolved_count = _checkpoint_and_count(next_df)
        resolved_df = resolved_df.unionByName(current_df.filter("rooted"))
    return resolved_df.unionByName(current_df.filter("NOT rooted")).selectExpr(
        "job_id",
        "IF(rooted, ancestor, NULL) AS root_job_id",
        "int(IF(rooted, distance, NULL)) AS depth",
        "NOT rooted AS blocked",
    )


def _checkpoint_and_count(edges_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the checkpointed edges and the counts of jobs with and without a resolved root."""
    observed_df, observation = attach_observation(
        edges_df, arrived=F.count_if("rooted")
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observation.get
    return checkpointed_df, metrics["arrived"], metrics["rows"] - metrics["arrived"]
