"""shopscope: customer analytics for an online retailer, as Spark DataFrame jobs.

Subpackages:
  sources    - declared schemas, readers and ingestion checks for the input tables
  functions  - column expressions (pricing, calendar, labels, segment rules)
  operators  - reusable DataFrame operators (checked broadcasts, exact quantiles)
  plans      - the analyses: priced lines, RFM, cohorts, baskets, reports, checks
  streaming  - incremental and streaming versions of the core analyses
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent with their code, so executors need
# Python, numpy and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
