"""Road-speed analytics on Spark: when, where and for how long traffic is congested."""

__version__ = "0.1.0"
