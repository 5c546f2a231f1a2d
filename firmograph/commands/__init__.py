"""CLI entry points for the jobs. Each command reads its inputs from paths and runs a plan."""

from firmograph.commands import (
    builds,
    recommendations,
    reports,
    streams,
    transfers,
    updates,
)
from firmograph.commands.shared import COMMANDS

__all__ = [
    "COMMANDS",
    "builds",
    "recommendations",
    "reports",
    "streams",
    "transfers",
    "updates",
]
