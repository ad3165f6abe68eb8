"""Sales analytics for an online shop on Apache Spark, from raw file ingestion to dashboards."""

from tillflow.rules import Rules
from tillflow.session import build_session
from tillflow.sources.layer import Layer

__all__ = ["Layer", "Rules", "build_session"]
