"""vitalake: a PySpark warehouse for health-insurance and clinical data.

Raw insurer extracts (members, coverage terms, doctor visits with free-text notes,
claims, the diagnosis-code catalog and language-model replies) are loaded into
bronze, silver and gold layers, checked for quality, and analysed, all with the
public DataFrame, SQL and Structured Streaming APIs.

Subpackages:
  sources    declared schemas, raw readers and the layered table store
  functions  column expressions (date repair, amounts, ages, codes, replies)
  operators  reusable DataFrame operators (sequence keys, intervals, checks, ...)
  plans      the warehouse jobs and analytical queries
  streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
