"""ETL jobs and reports.

Every function that takes `(spark, data_dir)` reads its tables from that directory
and returns a DataFrame. Functions that write also accept a `warehouse_dir`, which
defaults to a new warehouse in the cluster's scratch space.
"""
