"""The archive-to-tables stages as one lazily built chain of DataFrames.

``ArchiveStages`` wires the stages once: decode (the only Python step) -> parse -> validate ->
fallback flag -> normalise, and exposes every intermediate, so each derived table is a
projection of the same checked lines. Jobs write the checked lines and the files' statuses in
one pass to one Parquet table (:meth:`ArchiveStages.from_staged`) and fan that out to the four
tables, the ledger, the quarantine and the metrics, each of which reads only its own columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators import dedup, normalize, parse, quality
from devpulse.operators.normalize import EventRule
from devpulse.sources import archive
from devpulse.sources.archive import STATUS_COMPLETE, STATUS_TRUNCATED
from devpulse.session import small_python_batches, work_dir
from devpulse.sources.windows import WINDOW_END, WINDOW_START


def in_window(landed: DataFrame, start: str | None = WINDOW_START, end: str | None = WINDOW_END) -> DataFrame:
    """Landed archive objects whose file hour lies in ``[start, end)``; other objects dropped."""
    objects = archive.archive_objects(landed)
    if start is not None:
        objects = objects.where(F.col("file_hour") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        objects = objects.where(F.col("file_hour") < F.to_timestamp(F.lit(end)))
    return objects.drop("file_hour")


@dataclass
class ArchiveStages:
    """All stages from landed archive objects to normalised rows.

    ``landed`` has the binary-file shape ``path, modification_time, length, content``;
    ``bot_patterns`` are lower-case substrings marking bot logins; ``rules`` add or override
    what event types derive.
    """

    landed: DataFrame | None
    bot_patterns: Sequence[str]
    rules: Iterable[EventRule] | None = None
    keep: tuple[str, ...] = (STATUS_COMPLETE, STATUS_TRUNCATED)
    staged_rows: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_staged(
        cls,
        rows: DataFrame,
        bot_patterns: Sequence[str],
        rules: Iterable[EventRule] | None = None,
    ) -> "ArchiveStages":
        """Stages whose :meth:`staging_frame` was already written and read back."""
        return cls(None, bot_patterns, rules, staged_rows=rows)

    def materialize(self) -> "ArchiveStages":
        """Check every line once and cut the lineage there.

        The checked lines and file statuses are written as Parquet below the session's shared
        checkpoint folder; later stages read the columns they need. Without this cut, filters
        on derived columns (valid rows, fallen-back events) are pushed down with the whole
        JSON validation inlined into each reference, and plans grow by orders of magnitude.
        """
        if self.staged_rows is not None:
            return self
        spark = self.landed.sparkSession
        path = work_dir(spark, "archive")
        with small_python_batches(spark):
            self.staging_frame().write.parquet(path)
        return ArchiveStages.from_staged(spark.read.parquet(path), self.bot_patterns, self.rules)

    @cached_property
    def resolved_rules(self) -> dict[str, EventRule]:
        return normalize.resolve_rules(self.rules)

    @cached_property
    def decoded(self) -> DataFrame:
        return archive.decode_archives(self.landed, keep=self.keep)

    @cached_property
    def audit(self) -> DataFrame:
        return archive.audit_rows(self.decoded if self.staged_rows is None else self.staged_rows)

    @cached_property
    def lines(self) -> DataFrame:
        return archive.salvaged_lines(self.decoded)

    @cached_property
    def staged(self) -> DataFrame | None:
        """The staged checked lines with the payload text derived again from the stored variant
        (staging keeps the payload once; readers that never use the text never compute it)."""
        if self.staged_rows is None:
            return None
        ok = F.col("reject_stage").isNull()
        lines = self.staged_rows.where(F.col("line_no").isNotNull()).drop(*archive.FILE_COLUMNS)
        return lines.withColumn("payload_json", F.when(ok, F.to_json("payload")))

    @cached_property
    def parsed(self) -> DataFrame:
        """Every salvaged line with its parse outcome (``reject_reason``, ``json_kind``)."""
        if self.staged is not None:
            stage = F.col("reject_stage")
            return self.staged.withColumn(
                "reject_reason", F.when(stage == parse.STAGE_PARSE, F.col("reject_reason"))
            )
        return parse.parse_lines(self.lines)

    @cached_property
    def validated(self) -> DataFrame:
        if self.staged is not None:
            return self.staged
        return parse.validate_envelope(self.parsed)

    @cached_property
    def flagged(self) -> DataFrame:
        """Every salvaged line with its reject stage, envelope and ``fell_back`` flag."""
        if self.staged is not None:
            return self.staged
        return self._with_fallback(self.validated)

    def _with_fallback(self, validated: DataFrame) -> DataFrame:
        return normalize.with_fallback(validated, self.resolved_rules).withColumn(
            "fell_back", F.coalesce(F.col("fell_back"), F.lit(False))
        )

    def staging_frame(self) -> DataFrame:
        """Every checked line, and one row without ``line_no`` per file that tells its status.

        Both come from one pass over the files. Helper columns and the payload text are dropped
        (the text is derived again from the variant), and the raw line is kept only for rejected
        rows (valid rows carry their parsed payload instead).
        """
        rows = self._with_fallback(parse.validate_envelope(parse.parse_lines(self.decoded)))
        cols = [c for c in rows.columns if not c.startswith("_") and c not in ("payload_json", "line")]
        return rows.select(*cols, F.when(F.col("reject_stage").isNotNull(), F.col("line")).alias("line"))

    @cached_property
    def valid(self) -> DataFrame:
        return parse.valid_events(self.flagged).drop("fell_back")

    @cached_property
    def rejected(self) -> DataFrame:
        return parse.rejected_lines(self.flagged)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.normalize_events(self.valid, self.bot_patterns, self.rules)

    @cached_property
    def commits(self) -> DataFrame:
        return normalize.extract_push_commits(self.valid, self.rules)

    @cached_property
    def edges(self) -> DataFrame:
        return normalize.contribution_edges(self.valid, self.rules)

    @cached_property
    def funnel(self) -> DataFrame:
        return normalize.extract_funnel_events(self.valid, self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        return quality.file_ledger(self.audit, self.flagged)

    @cached_property
    def file_metrics(self) -> DataFrame:
        return quality.per_file_metrics(self.audit, self.flagged, self.commits)

    @cached_property
    def metrics(self) -> DataFrame:
        return quality.with_total(self.file_metrics)

    def events_table(self) -> DataFrame:
        return dedup.dedup_events(self.normalized)

    def commits_table(self) -> DataFrame:
        return dedup.dedup_commits(self.commits)

    def contributions_table(self) -> DataFrame:
        return dedup.dedup_contributions(self.edges)

    def funnel_table(self) -> DataFrame:
        return dedup.dedup_funnel(self.funnel)
