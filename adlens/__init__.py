"""adlens: Spark jobs for mobile ad-delivery (real-time bidding) logs.

The library turns landed 85-field text logs into a typed Parquet table and builds
the reports a delivery team reads from it: traffic per region, the delivery
funnel (requests, bids, wins, impressions, clicks, spend and cost), app
reports, business-district enrichment and weighted tag profiles per device.

Every operator is a function from DataFrames to a DataFrame made of Spark
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation on its own.
"""

__all__ = ["schema"]
