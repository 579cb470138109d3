"""marketlens: marketplace analytics on Spark.

Loads the raw tables of an online marketplace, profiles and cleans them,
and computes exploratory summaries, business reports, dashboard measures,
scorecards, streaming views and models, all as Spark DataFrame plans.
"""

__all__ = ["session", "schemas"]
