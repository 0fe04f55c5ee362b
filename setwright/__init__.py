"""Set-oriented data jobs on Spark: schema profiling, digest search, bitmaps, Bloom filters and chunked transfer."""

__version__ = "0.1.0"
