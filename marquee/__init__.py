"""marquee: turn messy movie-catalogue files into a star warehouse with Spark.

The package repairs mis-delimited exports, cleans text, numbers and dates,
builds dimensions with dense surrogate keys, loads and validates fact tables,
answers star-join reports and dashboards, and follows a feed of revisions
with Structured Streaming.  Every job is a DataFrame plan; nothing is pulled
through the Spark driver except small, bounded metadata.

Layout:
    functions  column expressions (cleaning, numeric and date parsing)
    sources    table, CSV, JDBC readers and the parquet warehouse
    operators  generic DataFrame operators (keys, dimensions, profiling,
               sketches, exact quantiles, graph algorithms)
    plans      the movie jobs: raw cleaning, star load, reports, upserts
    streaming  feed monitoring and streaming upserts
    jobs       one entry function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
