"""Streaming application that reads the input log and publishes the three chat metrics.

Configured by a TOML file; see `examples/live.toml` for the available settings.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.definitions import METRICS
from chatpulse.sources.logs import FileSink, KafkaSink, LogSource, MetricSink
from chatpulse.sources.workspace import shared_folder
from chatpulse.streaming.metrics import DEFAULT_GRACES_MS, LiveMetrics, text_tap
from chatpulse.streaming.runtime import Runtime


@dataclass(frozen=True)
class AppConfig:
    """Deployment configuration for the streaming application."""

    source: LogSource
    sink: MetricSink
    state_dir: str | None = None
    quarantine_dir: str | None = None
    landed_dir: str | None = None
    tap_dir: str | None = None
    trigger_interval: str | None = None
    every_update: bool = False
    metrics: list[str] = field(default_factory=lambda: list(DEFAULT_GRACES_MS))
    grace_ms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = {*self.metrics, *self.grace_ms} - DEFAULT_GRACES_MS.keys()
        if unknown:
            raise ValueError(
                f"unknown metrics {sorted(unknown)}; use {list(DEFAULT_GRACES_MS)}"
            )

    @classmethod
    def load(cls, path: str | Path) -> "AppConfig":
        """Load a TOML config file.

        `${NAME}` in options expands to that environment variable, e.g. to supply credentials.
        """
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        source = settings.pop("source")
        sink = settings.pop("sink")
        return cls(
            LogSource(source["format"], _resolve_options(source)),
            _create_sink(sink),
            **settings,
        )


def start(spark: SparkSession, config: AppConfig) -> list[StreamingQuery]:
    """Start the configured streaming queries, resuming each from its checkpoint."""
    state_dir = config.state_dir or f"{shared_folder(spark)}/chatpulse/live"
    live_metrics = LiveMetrics(
        sink=config.sink,
        runtime=Runtime(state_dir, config.trigger_interval),
        graces_ms=DEFAULT_GRACES_MS | config.grace_ms,
        every_update=config.every_update,
        tap=text_tap(spark, config.tap_dir) if config.tap_dir else None,
    )
    metrics = [metric for metric in METRICS if metric.topic in config.metrics]
    records_df = config.source.stream(spark)
    if config.landed_dir:
        return live_metrics.start_on_landed_log(records_df, config.landed_dir, metrics)
    return live_metrics.start_on_log(records_df, config.quarantine_dir, metrics)


def _create_sink(section: Mapping) -> MetricSink:
    if section["format"] == "kafka":
        return KafkaSink(_resolve_options(section))
    if section["format"] == "parquet":
        return FileSink(_resolve_options(section)["path"])
    raise ValueError(f"a sink's format is kafka or parquet, got {section['format']!r}")


def _resolve_options(section: Mapping) -> dict[str, str]:
    templates = {
        name: Template(str(value)) for name, value in section.get("options", {}).items()
    }
    try:
        return {
            name: template.substitute(os.environ)
            for name, template in templates.items()
        }
    except KeyError as exc:
        raise ValueError(f"the settings need the environment variable {exc}") from None
