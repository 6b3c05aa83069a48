"""Statistical outage models, fitted with Spark aggregations or MLlib."""
