"""Marts, reports and audits, implemented as DataFrame transformations.

Arguments named `orders`, `items`, `products` and `customers` are validated (silver) rows.
Arguments whose name starts with `raw` are unvalidated (bronze) rows.
"""
