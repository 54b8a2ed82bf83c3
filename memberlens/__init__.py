"""memberlens: customer and membership analytics on Spark DataFrames.

The package turns purchase logs into recency-frequency-monetary (RFM)
summaries, standardises raw member and product extracts with a
translation dictionary, and profiles the result (null counts, category
distributions, join cohorts, histograms, box statistics, label codes,
correlations and top-k rankings).

Every operator is a lazy function from DataFrames to a DataFrame built
from Spark's own functions, so Catalyst plans it and the same code runs
on a laptop or on a cluster.  Operators do not print or start or stop a
session, and the only rows they bring to the driver are small,
size-checked configuration: the translation dictionary and fitted label
codes.  Queries and jobs in :mod:`memberlens.plans` do the reading and
writing; :mod:`memberlens.streaming` keeps results current as files
arrive.
"""

__version__ = "0.1.0"
