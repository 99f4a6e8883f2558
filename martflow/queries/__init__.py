"""Every job and report as a function of a session and a data folder, returning a DataFrame.

The data folder is an archive of what a shop exported and when, one Parquet table each: `raw_orders`,
`raw_order_items`, `raw_products`, `raw_customers`, `landing_files` and `taxi_trips`. Reports read it directly.
Jobs that store tables replay it into a fresh namespace and return what they stored, so they never touch
production tables.
"""
