"""housewright: a Spark-native workflow from messy roster tables to house predictions.

The package reads delimited roster files, profiles tables, expands list-valued
attributes into positional features, publishes keyed feature tables, encodes
categorical and text columns, trains and evaluates a decision-tree classifier,
scores tables, files and JSON requests in batch or as a stream, and explains
the predictions.  Every step is a DataFrame job; nothing collects a table to
the driver except bounded model state (labels, a capped vocabulary, a tree).

Layout:

* ``functions``  column expressions (slots, tokens, draw keys, JSON checks)
* ``sources``    tables, delimited files, feature tables, JSON payloads
* ``operators``  reusable DataFrame operators (cleaning, profiling, encoding,
                 modelling, evaluation, explanation)
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs over scoring requests
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
