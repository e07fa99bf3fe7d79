"""Which ETL phases are complete, and on which inputs.

A phase notes its start before it writes anything, and its completion at the end, with
a version of its own and the version of the phase whose output it read.  Notes are
only ever added.  So a phase counts as complete while its last note is a
completion and the phase it read from is complete in that same version: once a phase
starts again, it and all that was built on it have expired.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetmart.sources.staging import Zone, read_stage

PHASES = ["extract", "validate", "transform", "load"]
NOTES = "number long, phase string, version string, read_phase string, read_version string, completed boolean"


@dataclass(frozen=True)
class PhaseLedger:
    """The notes of all runs in one staging area."""

    zone: Zone

    def _last_notes(self, spark: SparkSession) -> tuple[int, dict]:
        empty = spark.createDataFrame([], NOTES).schema
        notes = read_stage(spark, self.zone, "phases", empty, declared=True)
        last = notes.groupBy("phase").agg(F.max(F.struct(*empty.names)).alias("note")).select("note.*").collect()
        return max((n.number for n in last), default=0), {n.phase: n for n in last}

    def _note(self, spark: SparkSession, *values) -> None:
        number, _ = self._last_notes(spark)
        spark.createDataFrame([(number + 1, *values)], NOTES).coalesce(1).write.mode("append").parquet(self.zone.path("phases"))

    def versions(self, spark: SparkSession) -> dict[str, str]:
        """The complete phases with their versions."""
        _, notes = self._last_notes(spark)
        out: dict[str, str] = {}
        for phase in PHASES:
            note = notes.get(phase)
            if note and note.completed and (note.read_phase is None or out.get(note.read_phase) == note.read_version):
                out[phase] = note.version
        return out

    def begin(self, spark: SparkSession, phase: str, reads: str | None = None) -> tuple:
        """Note that ``phase`` starts, on the output of phase ``reads``.  Pass the result to
        :meth:`complete`."""
        started = (phase, uuid.uuid4().hex, reads, self.versions(spark).get(reads, "") if reads else None)
        self._note(spark, *started, False)
        return started

    def complete(self, spark: SparkSession, started: tuple) -> None:
        self._note(spark, *started, True)

    def missing(self, spark: SparkSession, phase: str, validated: bool) -> list[str]:
        """The phases that ``phase`` needs and that are not complete on what is staged now."""
        done = self.versions(spark)
        _, notes = self._last_notes(spark)
        needed = [p for p in PHASES[: PHASES.index(phase)] if validated or p != "validate"]
        source = "validate" if validated else "extract"
        other = phase == "load" and "transform" in done and notes["transform"].read_phase not in (None, source)
        return [p for p in needed if p not in done or (p == "transform" and other)]
