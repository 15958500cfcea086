"""gavel: Spark jobs for pay-per-bid auction capture and analysis.

Archived auction and listing pages become de-duplicated bid histories and
auction outcomes; stored histories feed item statistics, price histograms,
bidder profiles and z-scores, link tracking, lake maintenance and freshness
monitoring.  Every job is a DataFrame (or Structured Streaming) plan.
"""

__version__ = "0.1.0"
