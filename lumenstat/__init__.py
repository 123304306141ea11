"""lumenstat: table preparation, profiling, hold-out splits, additive-effects and
linear models, evaluation and chart statistics, written on Spark DataFrames.

Layout:
    sources/    readers for delimited text, CSV null tokens, persisted tables, artifacts
    functions/  Column helpers (text parsing, dates, lenient casts, rounding)
    operators/  DataFrame -> DataFrame building blocks (relational, profiling, splits,
                effects models, least squares, evaluation, chart statistics)
    plans/      the ratings, games and coffee studies, one function per published table
    streaming/  reserved; every input of the studies is a finite file
"""

__version__ = "0.1.0"
