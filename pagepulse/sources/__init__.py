"""Inputs: stored tables, landed text files (batch and stream) and broker topics."""

from pagepulse.sources.files import read_lines, socket_lines, stream_lines
from pagepulse.sources.tables import read_table

__all__ = [
    "read_lines",
    "read_table",
    "socket_lines",
    "stream_lines",
]
