"""shoplens: analytics for an online shop's orders, ad spend and FX feed on Apache Spark.

Every model is a function from DataFrames to a DataFrame, so a whole chain of models
(raw tables -> staging -> intermediate -> marts) is one lazy plan that Catalyst optimises
and runs. Jobs that write (ingestion, publishing, refreshes) live in ``shoplens.plans``;
continuous versions of the ingestion and fact jobs live in ``shoplens.streaming``.
"""

__version__ = "0.1.0"
