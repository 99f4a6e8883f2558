"""Predictive models trained on the shop's history. Each model trains only on data from before its cutoff."""
