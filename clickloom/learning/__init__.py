"""Models trained on warehouse tables using Spark ML or aggregations."""
