"""Starts a cleaner from the stored settings of its deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sources.kafka import read_log_stream
from sluice.sources.settings import effective_settings, settings_problems
from sluice.streaming import jobs
from sluice.streaming.registry import RegistryStore


class SettingsRefused(ValueError):
    """A deployment's settings have problems, so its cleaner must not start."""


def checked_settings(lines: DataFrame, deployment: str) -> dict[str, str]:
    """Effective settings of one deployment; raises with every problem found.

    A deployment without any line lacks all required settings.
    """
    settings = effective_settings(lines.where(F.col("deployment") == deployment))
    named = lines.sparkSession.createDataFrame([(deployment,)], "deployment string")
    problems = sorted(r.problem for r in settings_problems(settings, named).collect())
    if problems:
        raise SettingsRefused(f"deployment {deployment!r}: {', '.join(problems)}")
    return {r.setting: r.value for r in settings.collect()}


def start_cleaner(
    lines: DataFrame,
    deployment: str,
    brokers: str,
    catalog: DataFrame | None = None,
    raw_stream: DataFrame | None = None,
    publish: jobs.Publisher | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the cleaner that ``deployment`` describes in the settings ``lines``.

    With a ``catalog`` of declared schemas it is the fixed cleaner, else the
    evolving one.  ``brokers`` are those of the input cluster: Spark's Kafka
    source connects to them, not to the ZooKeeper address in ``zkQuorum``.
    All outputs and the learned registry are folders in ``ErrorDataDir``; the
    stream's progress is in ``CheckpointDir``.  Another stream, publisher or
    trigger can take the place of Kafka and ``batchDuration``.
    """
    found = checked_settings(lines, deployment)
    if publish is None:
        publish = jobs.kafka_publisher(found["outputBrokerList"], found["topicForOutPut"], brokers, found["topics"])
    if raw_stream is None:
        raw_stream = read_log_stream(lines.sparkSession, brokers, found["topics"], found["group"], int(found["numThreads"]))
    outputs = jobs.Outputs(found["ErrorDataDir"])
    job = {
        "outputs": outputs,
        "checkpoint": found["CheckpointDir"],
        "publish": publish,
        "trigger": trigger or {"processingTime": f"{int(found['batchDuration'])} seconds"},
        "seconds": int(found["writeFileWindowLength"]),
    }
    if catalog is not None:
        return jobs.start_fixed(raw_stream, catalog, **job)
    return jobs.start_evolving(raw_stream, RegistryStore(lines.sparkSession, outputs.path("registry")), **job)
