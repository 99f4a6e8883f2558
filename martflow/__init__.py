"""PySpark pipelines that turn retail CSV exports into data marts, reports and models."""
