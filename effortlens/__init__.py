"""Spark-native analytics for customer-effort survey scores.

The package turns raw survey exports, a monthly ad-spend export and scheduled
cancellations into a cleaned feature table, then runs segment profiles,
hypothesis tests, ad-spend and churn studies, segment-stability sweeps and a
score-driver forest over it.  Every operator takes and returns Spark
DataFrames; nothing is collected to the driver except bounded summaries
(bin edges, model coefficients, fitted trees).
"""

from effortlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
