"""Forecasting, risk scoring and clustering models, and the baselines they must outperform.

Models are trained without downsampling. The default estimators are those that meet each job's acceptance criteria
in the fewest passes over the data; jobs that take an ``estimator`` accept any other MLlib estimator, such as
gradient-boosted trees. Each job writes its evaluation metrics to ``csv/<job>_metrics``.
"""
