"""orderlake: Spark jobs for an e-commerce order feed.

Producers drop JSON Lines batches of customer, order and payment records into a
landing prefix. The jobs in this package parse and clean those batches, publish
cleaned orders as versioned CSV batches, load the batches into a typed warehouse
table, catalog the files, and report on quality and revenue. Every job is a
DataFrame plan; paths, table names, clocks and batch ids are arguments.
"""

__version__ = "0.1.0"
