"""Models trained on network traffic. Features are Spark aggregates, and models are fitted with MLlib."""
