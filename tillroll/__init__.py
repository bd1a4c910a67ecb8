"""tillroll: a Spark warehouse for shop invoice lines.

Raw invoice lines are typed, cleaned and deduplicated into staging, normalized
into five related entities, shaped into a star schema with dense surrogate keys
and row lineage, validated against declared constraints, published atomically
and exported to Parquet. Monthly and periodic sales metrics run on the star
schema. Every step is a DataFrame -> DataFrame operator planned by Catalyst.

The few Python functions that run on executors (workbook decoding, streaming
state) are shipped with each task by value, so executors need no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
