"""tidemark: a retail warehouse built on Spark DataFrames.

Raw shop sources (database extracts, CSV landings, an event log and a product
change feed) are standardised into Silver tables, invalid rows are set aside
with the rules they failed, and a star schema of four dimensions and four
facts is built as Gold. Reports, data-quality checks, incremental loads and
streaming ingestion all run as Spark jobs over the same operators.

Subpackages:

* ``functions``  column expressions (text cleaning, lenient parsing, date keys,
  ordering keys)
* ``sources``    readers and writers: files, databases, the lake layout
* ``operators``  reusable DataFrame -> DataFrame operators
* ``plans``      the retail model: dataset specs, Silver, Gold, reports, jobs
* ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
