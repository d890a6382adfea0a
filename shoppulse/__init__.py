"""Shop app metrics on Spark.

Log collection (decode, stamp, archive, route, quarantine), the daily-active
device table (each device's first launch per local day, batch and streaming),
order and member change feeds, the sale-detail table and the dashboard's
reports, all as DataFrame functions that Catalyst plans and Spark distributes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
