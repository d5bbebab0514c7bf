"""changecast: software-change analytics and prediction on Spark.

Turns commit logs of many repositories into a file-by-window panel of change
metrics, labels each row by whether the file changes in the next window,
cleans and profiles the panel, derives pull-request features, compares
classifiers with class balancing and nested cross-validation, and scores new
records in batch or as a stream.
"""

from changecast.config import PanelConfig, TrimConfig

__all__ = ["PanelConfig", "TrimConfig"]
