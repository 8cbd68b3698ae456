"""strata: incremental lakehouse pipelines on Spark.

ERP extracts and retail change feeds are landed in an all-text bronze layer,
typed and de-duplicated into silver, kept as type-2 dimensions and append-only
facts, and served as a sales mart and inventory, bill-of-materials and
data-quality reports.  Everything is composed from DataFrame and Spark SQL
operations, so Catalyst and adaptive execution plan the work.
"""
