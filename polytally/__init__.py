"""Counts, distributions and shares over multi-valued categorical text fields, on Spark.

Sub-packages:

* :mod:`polytally.functions`: column expressions (splitting, trimming, percentages);
* :mod:`polytally.sources`: text files, register tables, versioned result tables;
* :mod:`polytally.operators`: DataFrame operators (records, values, aggregates, joins);
* :mod:`polytally.plans`: the register reports and the jobs built from the operators;
* :mod:`polytally.streaming`: the inbox read as a stream.
"""

__version__ = "0.1.0"
