"""telpulse: customer analytics for telecom home services, built on Spark.

The package turns account, product, billing, call-centre, web and campaign
tables into point-in-time features, labels, scores, offer decisions,
recommendations and data-quality reports.  Every job is a Spark DataFrame
plan; nothing is pulled through the driver.
"""

from telpulse.session import build_session, checkpoint_root, scratch_path
from telpulse.sources.tables import Tables

__all__ = ["build_session", "checkpoint_root", "scratch_path", "Tables"]
