"""Model training, class rebalancing, explainability and evaluation, all as distributed Spark jobs."""
