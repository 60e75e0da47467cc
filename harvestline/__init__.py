"""harvestline: harmonise field and sensor measurements with Spark.

The library turns data-logger files into long time-series records, rolls
readings up by day under export rules written in value-type comments,
translates sample sheets into a standard vocabulary, merges results into
template sheets cell by cell, and builds variable glossaries from workbook
corpora. Every operator is a ``DataFrame -> DataFrame`` function; only
sources and sinks take paths.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
