"""tillroll: retail sales, customer and agent-log analytics on Apache Spark.

Operators take DataFrames and return lazy DataFrames (``tillroll.operators``);
report jobs read named tables from a folder and run one analysis each
(``tillroll.plans``); ``tillroll.sources`` reads and writes tables, CSV and
asset files; ``tillroll.streaming`` audits tool events as they arrive.
"""

__version__ = "0.1.0"
