"""Reading extracts and exports, the lake layout, and table writers."""

from caskflow.sources.extracts import Extracts, read_extract, read_extracts
from caskflow.sources.lake import Lake

__all__ = ["Extracts", "Lake", "read_extract", "read_extracts"]
