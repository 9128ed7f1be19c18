"""Jobs that write their published outputs (several tables per job where the study
publishes several), on top of the DataFrame-returning jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from actigrid.plans import absolute, devices, exports, ingest, merge, relative, steps, truth
from actigrid.session import materialize
from actigrid.sources.writers import write_by_session, write_session_views, write_table

# The two per-session views of the labelled training samples.
TRAINING_VIEWS = {
    "all_labels": [
        "ts", "date_time", "date", "activity_type", "broad_activity_type", "work_type", "posture", "sedentary_not", "walking_not",
        "activity_intensity", "quality", "x", "y", "z", "step",
    ],
    "motion": ["ts", "x", "y", "z", "posture", "step"],
}


def write_behavior_log(spark: SparkSession, root: str, out: str) -> None:
    """Clean events and quarantined rows, written apart (reruns replace both)."""
    rows = ingest.ingest_behavior_log(spark, root)
    write_table(rows.where(~F.col("quarantined")), f"{out}/behavior_events_clean")
    write_table(rows.where(F.col("quarantined")), f"{out}/behavior_events_quarantine")


def write_two_track_timeline(spark: SparkSession, root: str, out: str) -> None:
    """The cleaned two-track timeline, partitioned by session."""
    write_by_session(relative.two_track_timeline(spark, root), f"{out}/two_track_timeline")


def write_absolute_timeline(spark: SparkSession, root: str, out: str) -> None:
    """The coded absolute-time timeline, partitioned by session."""
    write_by_session(absolute.absolute_timeline(spark, root), f"{out}/absolute_timeline")


def write_truth_timeline(spark: SparkSession, root: str, out: str) -> None:
    """The ground-truth timeline, partitioned by session."""
    write_by_session(truth.truth_timeline(spark, root), f"{out}/truth_timeline")


def write_step_timeline(spark: SparkSession, root: str, out: str) -> None:
    """The per-step table and the per-second table."""
    write_by_session(steps.tag_steps_with_state(spark, root), f"{out}/steps_per_step")
    write_by_session(steps.step_timeline(spark, root), f"{out}/steps_per_second")


def write_merged_truth(spark: SparkSession, root: str, out: str) -> None:
    """Full and clean editions of the merged ground truth, after checking that no second
    appears twice, and a report of the sessions whose seconds outside the overlap don't balance."""
    inp = merge.MergeInputs(spark, root)
    full = materialize(merge.merged_full(spark, root, inp))
    dupes = full.groupBy("id", "do", "ts").count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError("merged ground truth holds a second twice")
    unbalanced = merge.check_overlap_balance(spark, root, inp).where("balanced = false")
    write_table(unbalanced, f"{out}/merged_truth_unbalanced_sessions")
    write_by_session(full, f"{out}/merged_truth_full")
    write_by_session(merge.clean_edition(full), f"{out}/merged_truth_clean")


def write_training_set(spark: SparkSession, root: str, out: str) -> None:
    """Two views per session of the labelled samples, plus the coverage report."""
    write_session_views(materialize(merge.training_views(spark, root)), f"{out}/training_set", TRAINING_VIEWS)
    write_table(merge.training_set_report(spark, root), f"{out}/training_set_report")


def write_device_agreement(spark: SparkSession, root: str, out: str) -> None:
    """Aligned epochs, the bout summary and the per-participant file diagnostics."""
    write_table(devices.align_devices(spark, root), f"{out}/aligned_epochs")
    write_table(devices.device_agreement(spark, root), f"{out}/device_agreement")
    write_table(devices.diagnose_source_pairs(spark, root), f"{out}/source_diagnostics")
    write_table(devices.device_b_file_report(spark, root), f"{out}/device_b_file_report")


def write_timeline_csv(spark: SparkSession, root: str, out: str) -> None:
    """The two-track timeline as headed CSV, sessions and seconds in order."""
    exports.timeline_as_csv(spark, root, f"{out}/two_track_timeline_csv")


def write_published_layouts(spark: SparkSession, root: str, out: str) -> None:
    """The timeline in every published layout, with the data dictionary."""
    dictionary = exports.write_layouts(materialize(relative.timeline_runs(spark, root)), f"{out}/layouts")
    write_table(dictionary, f"{out}/layout_dictionary")


WRITERS = {
    "timeline_csv": write_timeline_csv,
    "publish_layouts": write_published_layouts,
    "ingest_behavior_log": write_behavior_log,
    "two_track_timeline": write_two_track_timeline,
    "absolute_timeline": write_absolute_timeline,
    "truth_timeline": write_truth_timeline,
    "step_timeline": write_step_timeline,
    "merged_truth": write_merged_truth,
    "training_set": write_training_set,
    "device_agreement": write_device_agreement,
}
