"""The bank's tables and reports.

Each module defines change log transformations, followed by queries that take ``(spark, data_dir)``
and apply them to a directory of input tables. Queries that publish tables also take ``output_dir``.
"""
