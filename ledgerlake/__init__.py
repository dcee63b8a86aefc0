"""ledgerlake: a Spark-native lakehouse for retail-banking change-data-capture replicas.

Raw replicas arrive as one row per delivered version of a source row.  The
library loads them incrementally into a silver layer, publishes gold tables,
runs data-quality checks and computes customer and account analytics on top.
Everything is expressed with the DataFrame API and built-in functions so that
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
