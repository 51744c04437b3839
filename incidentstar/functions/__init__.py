"""Column expressions used across the operators."""

from incidentstar.functions.text import WHITESPACE, strip, title_case
from incidentstar.functions.timeparse import parse_wall_clock

__all__ = ["WHITESPACE", "strip", "title_case", "parse_wall_clock"]
