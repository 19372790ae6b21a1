"""dealmart: daily reporting jobs of a deals-and-vouchers marketplace on Apache Spark.

The package turns raw merchant, deal, review, outlet, order and payment tables into
reporting tables (a merchant-day mart and a voucher mart) plus a set of analytical,
data-quality, incremental and streaming jobs over the same sources.

Layout:

- ``dealmart.sources``: declared source schemas, schema-checked reads, and safe
  table replacement / partition overwrite / keyed merge for stored results.
- ``dealmart.functions``: column expressions (local business date, code decoders,
  money conversion, text normalisation) and nested-array flattening.
- ``dealmart.operators``: the jobs, as pure functions from DataFrames to a DataFrame.
- ``dealmart.plans``: compositions that read the sources from a root path, run jobs
  and write the reporting tables.
- ``dealmart.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
