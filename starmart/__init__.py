"""starmart: a retail sales warehouse built on Spark DataFrames.

Turns flat pet-shop sales records into a validated star schema (customer, seller,
product, store, supplier and date dimensions plus a sales fact) and publishes
business reports from it. CSV drops are parsed, validated and appended to the
staged sales table, in batch or as a Structured Streaming job.
"""

__version__ = "0.1.0"
