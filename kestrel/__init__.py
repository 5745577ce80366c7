"""kestrel: Spark jobs for movie ratings, census freight, follower graphs, word streams and file landing areas.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
operators so that Catalyst plans the scans, shuffles and joins.  Each job also
has a ``*_job(spark, data_dir)`` entry point that reads the parquet tables of
one data folder and returns the result DataFrame.
"""

__version__ = "0.1.0"
