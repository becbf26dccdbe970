"""lexiforge: build dictionary lexicons from large text collections with Spark.

The library turns delivered dictionary volumes and stored text files into
prefix counts, marker lists, headword entries and headword-to-marker
lexicons.  Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
