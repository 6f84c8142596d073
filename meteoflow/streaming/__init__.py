"""Structured Streaming forms of the loaders and the alerting.

Every stream keeps its progress in a checkpoint folder, so a restart
resumes where it stopped. Sinks are either idempotent ``foreachBatch``
merges into a TableStore (a replayed batch changes nothing) or Spark's
exactly-once file sink. No watermark is used: late rows, however old, are
always accepted.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Trigger:
    """How often a stream runs: all available data once, or on an interval."""

    interval: str | None = None

    def apply(self, writer):
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


ONCE = Trigger()
EVERY_MINUTE = Trigger("60 seconds")
