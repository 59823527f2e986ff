"""Statistical models, fitted with Spark aggregations and MLlib."""
