"""Which state of its run's predictions a submission was made from.

A submission and the predictions behind it meet in time: what counts is the last
upload of each member at that moment. Joining every submission with all members
of its run would take a row for each pair. Instead each upload is turned into
what it changes, for its run as a whole: how many members have a prediction and
how many differ from their final one. Running sums of these changes, taken over
uploads and submissions in one order of time, give every submission its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.cumulative import prefix_sums
from podium.operators.joins import attach_scalars
from podium.sources.tables import Tables


def upload_changes(preds: DataFrame, members: DataFrame) -> DataFrame:
    """What each upload for a test member changes: ``n_preds`` (members of the
    run with a prediction) and ``n_changed`` (members whose prediction isn't
    their final one). Before its first upload a member has no prediction."""
    test = members.filter(F.col("split") == "test").select("member_id")
    uploads = preds.select("run_id", "member_id", "written_ts", "pred").dropDuplicates(["run_id", "member_id", "written_ts"]).join(test, "member_id")
    # A few uploads for each run and member.
    versions = Window.partitionBy("run_id", "member_id").orderBy("written_ts")
    final = F.last("pred").over(versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.lag("pred").over(versions)
    first = F.row_number().over(versions) == 1
    rows = uploads.select("run_id", "written_ts", "pred", before.alias("before"), final.alias("final"), first.alias("first"))
    given = lambda c: F.col(c).isNotNull().cast("long")
    other = lambda c: (~F.col(c).eqNullSafe(F.col("final"))).cast("long")
    changes = rows.groupBy("run_id", "written_ts").agg(F.sum(given("pred") - given("before")).alias("n_preds"), F.sum(other("pred") - other("before")).alias("n_changed"))
    # Long before anything is uploaded, all members with a final prediction differ from it.
    start = rows.filter("first").groupBy("run_id").agg(F.sum(given("final")).alias("n_changed"))
    return changes.unionByName(start.withColumn("written_ts", F.lit(None).cast("timestamp_ntz")).withColumn("n_preds", F.lit(0).cast("long")))


def submission_provenance_frame(submissions: DataFrame, preds: DataFrame, members: DataFrame) -> DataFrame:
    """For each submission of a run: the test predictions there were when it was
    submitted (``n_preds``, ``coverage``, ``last_written_ts``), how many of them
    have changed since, and whether the submission can be made again."""
    changes = upload_changes(preds, members).withColumn("at", F.col("written_ts")).withColumn("sub_id", F.lit(None).cast("bigint"))
    asked = submissions.filter(F.col("run_id").isNotNull()).select("sub_id", "team_id", "run_id", "submitted_ts", F.col("submitted_ts").alias("at"))
    both = changes.unionByName(asked, allowMissingColumns=True)
    # An upload at the very moment of a submission counts, so it comes first (null ids do).
    known = prefix_sums(both, ["run_id"], [F.col("at"), F.col("sub_id")], ["n_preds", "n_changed"], greatest=["written_ts"])
    test = members.agg(F.count_if(F.col("split") == "test").alias("n_test"))
    known = attach_scalars(known.filter(F.col("sub_id").isNotNull()), test)
    n_preds, n_changed = F.col("n_preds_before"), F.col("n_changed_before")
    return known.select("sub_id", "team_id", "run_id", "submitted_ts", F.col("written_ts_before").alias("last_written_ts"), n_preds.alias("n_preds"),
                        F.try_divide(n_preds, F.col("n_test")).alias("coverage"), n_changed.alias("n_changed"),
                        ((n_preds > 0) & (n_changed == 0)).alias("reproducible"))


def submission_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Per submission: the state of its run's test predictions at that time, and what changed since."""
    t = Tables(spark, base)
    return submission_provenance_frame(t.submissions, t.preds, t.members)
