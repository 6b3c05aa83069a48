"""Outage analytics on Spark for a network's monitoring and provisioning feeds."""

from linewatch.feeds import Feeds

__all__ = ["Feeds"]
