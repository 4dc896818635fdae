"""Tested, privacy-aware sales marts on Apache Spark."""

from tallyveil.session import start_session
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target

__version__ = "0.1.0"

__all__ = ["Annotations", "Sources", "Tag", "Target", "start_session"]
