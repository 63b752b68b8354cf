"""grimoire: page extraction, record search and link ranking as Spark jobs.

Raw saved pages become typed records through built-in string expressions, the
records are searched with DataFrame filters or SQL, and the link graph between
pages is ranked with iterative PageRank. Every operator takes and returns
DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
